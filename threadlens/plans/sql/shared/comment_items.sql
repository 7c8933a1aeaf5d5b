-- Comment items with the reason for rejecting them, if any.
SELECT * EXCLUDE (likes, published_at),
       try_cast(regexp_extract(likes, '^[+-]?\d+$') AS BIGINT) AS like_count, published_at,
       CASE WHEN comment_id || author || text || likes || published_at IS NULL THEN 'missing_field'
            WHEN like_count IS NULL THEN 'bad_counter' END AS reason
FROM (
    SELECT page_id, item_pos, page_no, fetched_at, video_id,
           item ->> '$.id' AS comment_id,
           item ->> '$.snippet.topLevelComment.snippet.authorDisplayName' AS author,
           item ->> '$.snippet.topLevelComment.snippet.textDisplay' AS text,
           item ->> '$.snippet.topLevelComment.snippet.likeCount' AS likes,
           item ->> '$.snippet.topLevelComment.snippet.publishedAt' AS published_at
    FROM raw_items
    WHERE source = 'comment_pages'
)
