-- Each comment's winning version among stored rows and landed items; a stored row wins a tie.
SELECT video_id, comment_id, author, text, like_count, published_at, fetched_at,
       CASE WHEN stored THEN 'kept'
            WHEN bool_or(stored) OVER (PARTITION BY comment_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (
    SELECT true AS stored, * FROM video_comments
    UNION ALL BY NAME SELECT false AS stored, * FROM comment_items WHERE reason IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY comment_id ORDER BY fetched_at DESC, stored DESC, page_id DESC, item_pos DESC) = 1
