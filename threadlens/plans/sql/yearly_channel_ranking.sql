WITH totals AS (
    SELECT year, channel_id, coalesce(sum(view_count), 0)::BIGINT AS total_views, count(*) AS n_videos
    FROM current_videos
    WHERE year IS NOT NULL AND channel_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY total_views DESC, channel_id)::INT AS channel_rank,
           channel_id, total_views, n_videos,
           total_views / nullif(sum(total_views) OVER (PARTITION BY year), 0) AS view_share
    FROM totals
)
SELECT later.*, earlier.channel_rank AS previous_rank
FROM ranked AS later
LEFT JOIN ranked AS earlier ON earlier.channel_id = later.channel_id AND earlier.year = later.year - 1
WHERE later.channel_rank <= 10
