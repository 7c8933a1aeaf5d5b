SELECT video_id, title, description, published_at, channel_title, channel_id, tags,
       view_count, like_count, comment_count, duration, definition
FROM current_videos
WHERE video_id IN (SELECT video_id FROM search_hits)
