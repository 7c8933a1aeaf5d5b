SELECT video_id, comment_id, author, text, like_count, published_at,
       row_number() OVER (PARTITION BY video_id ORDER BY time DESC NULLS LAST, comment_id)::INT AS comment_rank
FROM current_comments
QUALIFY comment_rank <= 800
