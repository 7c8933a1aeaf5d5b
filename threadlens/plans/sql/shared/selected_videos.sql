-- The first 50 distinct videos of each search of the years 2014 to 2025.
SELECT DISTINCT video_id
FROM (
    SELECT * FROM search_items
    WHERE reason IS NULL AND search_year BETWEEN 2014 AND 2025
    QUALIFY row_number() OVER (
        PARTITION BY search_phrase, search_year, video_id ORDER BY page_no, page_id, item_pos) = 1
)
QUALIFY row_number() OVER (PARTITION BY search_phrase, search_year ORDER BY page_no, page_id, item_pos) <= 50
