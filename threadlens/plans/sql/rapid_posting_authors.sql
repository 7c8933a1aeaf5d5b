SELECT author, max(burst) AS max_burst, first(time ORDER BY burst DESC, time) AS burst_end,
       count(*) AS n_comments, count(DISTINCT video_id) AS n_videos
FROM (
    SELECT *, count(*) OVER (PARTITION BY author ORDER BY epoch_us(time) RANGE 600000000 PRECEDING) AS burst
    FROM current_comments
    WHERE author <> '' AND time IS NOT NULL
)
GROUP BY author
HAVING max_burst >= 5
