SELECT video_id, comment_id, author, text, like_count, published_at FROM video_comments
