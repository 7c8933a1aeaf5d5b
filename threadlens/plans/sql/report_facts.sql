SELECT (SELECT count(*) FROM videos) AS n_videos, (SELECT count(*) FROM video_comments) AS n_comments,
       first(stance ORDER BY n DESC, stance) AS top_stance, max(n) AS top_stance_count
FROM (SELECT stance, count(*) AS n FROM comment_rows GROUP BY stance)
