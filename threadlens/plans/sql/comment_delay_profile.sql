SELECT video_year,
       CASE WHEN hours < 0 THEN 'before' WHEN hours < 1 THEN 'hour' WHEN hours < 24 THEN 'day'
            WHEN hours < 7 * 24 THEN 'week' WHEN hours < 30 * 24 THEN 'month'
            WHEN hours < 365 * 24 THEN 'year' ELSE 'later' END AS delay_class,
       count(*) AS n_comments, count(*) / sum(count(*)) OVER (PARTITION BY video_year) AS share
FROM (
    SELECT v.utc_year AS video_year, (epoch_us(c.time) - epoch_us(v.time)) / 3600e6 AS hours
    FROM current_comments AS c JOIN current_videos AS v USING (video_id)
)
WHERE hours IS NOT NULL
GROUP BY video_year, delay_class
