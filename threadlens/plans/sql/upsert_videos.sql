SELECT video_id, title, description, published_at, channel_title, channel_id, tags,
       view_count, like_count, comment_count, duration, definition, fetched_at,
       CASE WHEN stored THEN 'kept'
            WHEN bool_or(stored) OVER (PARTITION BY video_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM (
    SELECT true AS stored, * FROM videos
    UNION ALL BY NAME SELECT false AS stored, * FROM video_items WHERE reason IS NULL
)
QUALIFY row_number() OVER (
    PARTITION BY video_id ORDER BY fetched_at DESC, stored DESC, page_id DESC, item_pos DESC) = 1
