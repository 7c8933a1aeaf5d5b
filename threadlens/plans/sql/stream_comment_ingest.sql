SELECT DISTINCT video_id, comment_id, author, text, like_count, published_at FROM comment_items WHERE reason IS NULL
