-- The first 800 distinct comments of each selected video.
SELECT *
FROM (
    SELECT * FROM comment_items
    WHERE reason IS NULL AND video_id IN (SELECT video_id FROM selected_videos)
    QUALIFY row_number() OVER (PARTITION BY video_id, comment_id ORDER BY page_no, page_id, item_pos) = 1
)
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY page_no, page_id, item_pos) <= 800
