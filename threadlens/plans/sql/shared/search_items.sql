-- Search items with the reason for rejecting them, if any.
SELECT *, CASE WHEN video_id || title || description || published_at || channel_id || channel_title IS NULL
               THEN 'missing_field' END AS reason
FROM (
    SELECT page_id, item_pos, search_phrase, search_year, page_no,
           item ->> '$.id.videoId' AS video_id,
           item ->> '$.snippet.title' AS title,
           item ->> '$.snippet.description' AS description,
           item ->> '$.snippet.publishedAt' AS published_at,
           item ->> '$.snippet.channelId' AS channel_id,
           item ->> '$.snippet.channelTitle' AS channel_title
    FROM raw_items
    WHERE source = 'search_pages'
)
