SELECT video_id, fetched_at, lag(fetched_at) OVER fetches AS previous_fetched_at,
       view_count - lag(view_count) OVER fetches AS views_gained,
       views_gained / ((epoch_us(fetched_at) - epoch_us(previous_fetched_at)) / 86400e6) AS views_per_day
FROM (SELECT DISTINCT video_id, fetched_at, view_count FROM videos WHERE view_count > 0)
WINDOW fetches AS (PARTITION BY video_id ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL
