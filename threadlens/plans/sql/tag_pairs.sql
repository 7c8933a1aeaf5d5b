WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS n
    FROM (
        SELECT DISTINCT video_id, trim(lower(given), ' ') AS tag
        FROM (SELECT video_id, unnest(tags) AS given FROM current_videos)
    )
    WHERE tag <> ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_videos,
       count(*) * (SELECT count(DISTINCT video_id) FROM uses) / (a.n * b.n) AS lift
FROM uses AS a JOIN uses AS b ON a.video_id = b.video_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.n, b.n
HAVING n_videos >= 3
