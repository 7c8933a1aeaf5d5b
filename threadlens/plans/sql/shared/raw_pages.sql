-- Every raw page with the reason for rejecting it, or else its JSON.
SELECT *, CASE WHEN reason IS NULL THEN body END::JSON AS page
FROM (
    SELECT *,
           CASE WHEN source = 'comment_pages' AND http_status = 403 THEN 'comments_disabled'
                WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
                WHEN json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' END AS reason
    FROM (
        SELECT 'search_pages' AS source, * FROM search_pages
        UNION ALL BY NAME SELECT 'video_pages' AS source, * FROM video_pages
        UNION ALL BY NAME SELECT 'comment_pages' AS source, * FROM comment_pages
    )
)
