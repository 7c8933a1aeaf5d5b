SELECT channel_title, channel_id, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
       count(*) OVER (PARTITION BY channel_title) AS channels_with_title,
       count(*) OVER (PARTITION BY channel_id) AS titles_of_channel
FROM videos
WHERE channel_title IS NOT NULL AND channel_id IS NOT NULL
GROUP BY channel_title, channel_id
QUALIFY channels_with_title > 1 OR titles_of_channel > 1
