WITH events AS (
    SELECT *, epoch_us(time) - lag(epoch_us(time)) OVER (PARTITION BY video_id ORDER BY time) AS pause
    FROM (SELECT DISTINCT video_id, comment_id, time FROM comment_rows WHERE time IS NOT NULL)
)
SELECT video_id, min(time) AS session_start, max(time) AS session_end, count(*) AS n_comments
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY video_id ORDER BY time) AS bout FROM events)
GROUP BY video_id, bout
