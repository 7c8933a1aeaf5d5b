SELECT *
FROM (
    SELECT source, page_id, NULL::INT AS item_pos, reason FROM raw_pages
    UNION ALL SELECT 'search_pages', page_id, item_pos, reason FROM search_items
    UNION ALL SELECT 'video_pages', page_id, item_pos, reason FROM video_items
    UNION ALL SELECT 'comment_pages', page_id, item_pos, reason FROM comment_items
)
WHERE reason IS NOT NULL
