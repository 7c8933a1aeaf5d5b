SELECT year, month, stance,
       row_number() OVER (
           PARTITION BY year, month, stance ORDER BY like_count DESC NULLS LAST, comment_id)::INT AS like_rank,
       comment_id, video_id, like_count, text
FROM current_comments
WHERE date IS NOT NULL
QUALIFY like_rank <= 3
