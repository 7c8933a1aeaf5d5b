SELECT channel_title, sum(view_count)::BIGINT AS total_views, count(*) AS video_count
FROM current_videos
GROUP BY channel_title
