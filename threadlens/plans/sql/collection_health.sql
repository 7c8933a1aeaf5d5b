SELECT source, outcome, count(DISTINCT page_id) AS n_pages, count(item_pos) AS n_items
FROM (
    SELECT source, page_id, NULL::INT AS item_pos, coalesce(reason, 'empty_page') AS outcome
    FROM raw_pages ANTI JOIN raw_items USING (source, page_id)
    UNION ALL SELECT 'search_pages', page_id, item_pos, coalesce(reason, 'accepted') FROM search_items
    UNION ALL SELECT 'video_pages', page_id, item_pos, coalesce(reason, 'accepted') FROM video_items
    UNION ALL SELECT 'comment_pages', page_id, item_pos, coalesce(reason, 'accepted') FROM comment_items
)
GROUP BY ALL
