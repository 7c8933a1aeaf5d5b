-- Messages of at least three authors under at least two videos.
SELECT message, count(*) AS n_comments, count(DISTINCT nullif(author, '')) AS n_authors,
       count(DISTINCT video_id) AS n_videos, min(date) AS first_date, max(date) AS last_date
FROM current_comments
WHERE message IS NOT NULL
GROUP BY message
HAVING n_authors >= 3 AND n_videos >= 2
