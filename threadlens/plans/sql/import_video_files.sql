SELECT video_id, title, description, published_at, channel_title, channel_id, tags,
       view_count, like_count, comment_count, duration, definition, year
FROM video_rows
