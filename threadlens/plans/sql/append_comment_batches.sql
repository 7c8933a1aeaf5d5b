SELECT video_id, comment_id, author, text, like_count, published_at, fetched_at FROM video_comments
UNION ALL
SELECT video_id, comment_id, author, text, like_count, published_at, fetched_at FROM comment_items WHERE reason IS NULL
