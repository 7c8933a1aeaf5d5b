SELECT video_id, utc_year AS year,
       row_number() OVER (PARTITION BY utc_year ORDER BY time DESC, video_id)::INT AS year_rank,
       title, time AS published_time
FROM matching_videos
WHERE utc_year BETWEEN 2014 AND 2025
QUALIFY year_rank <= 50
