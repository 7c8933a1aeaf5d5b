-- The latest details of the selected videos.
SELECT * FROM video_items
WHERE reason IS NULL AND video_id IN (SELECT video_id FROM selected_videos)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC, item_pos DESC) = 1
