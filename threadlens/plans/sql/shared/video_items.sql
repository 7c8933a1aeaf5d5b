-- Video items with the reason for rejecting them, if any.
SELECT * EXCLUDE (counters, duration, definition),
       counters[1] AS view_count, counters[2] AS like_count, counters[3] AS comment_count, duration, definition,
       CASE WHEN video_id || duration || definition IS NULL THEN 'missing_field'
            WHEN list_count(counters) < 3 THEN 'bad_counter' END AS reason
FROM (
    SELECT page_id, item_pos, fetched_at,
           item ->> '$.id' AS video_id,
           item ->> '$.snippet.title' AS title,
           item ->> '$.snippet.description' AS description,
           item ->> '$.snippet.publishedAt' AS published_at,
           item ->> '$.snippet.channelTitle' AS channel_title,
           item ->> '$.snippet.channelId' AS channel_id,
           item ->> '$.snippet.tags[*]' AS tags,
           [try_cast(regexp_extract(coalesce(counter, '0'), '^[+-]?\d+$') AS BIGINT)
            FOR counter IN json_extract_string(
                item, ['$.statistics.viewCount', '$.statistics.likeCount', '$.statistics.commentCount'])] AS counters,
           item ->> '$.contentDetails.duration' AS duration,
           item ->> '$.contentDetails.definition' AS definition
    FROM raw_items
    WHERE source = 'video_pages'
)
