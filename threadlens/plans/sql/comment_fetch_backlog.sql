WITH ids AS (
    SELECT video_id FROM search_items WHERE reason IS NULL UNION SELECT video_id FROM comment_pages
), counted AS (
    SELECT video_id, count(DISTINCT comment_id) AS n FROM comment_items WHERE reason IS NULL GROUP BY video_id
), asked AS (
    SELECT video_id, bool_or(http_status = 403) AS disabled FROM comment_pages GROUP BY video_id
), last_page AS (
    SELECT video_id, page ->> '$.nextPageToken' AS token
    FROM raw_pages
    WHERE source = 'comment_pages' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY page_no DESC, page_id DESC) = 1
)
SELECT video_id, coalesce(n, 0) AS n_comments,
       CASE WHEN n >= 800 OR last_page.video_id IS NOT NULL AND coalesce(token, '') = '' THEN 'complete'
            WHEN disabled THEN 'disabled'
            WHEN last_page.video_id IS NOT NULL THEN 'resume'
            WHEN asked.video_id IS NOT NULL THEN 'failed'
            ELSE 'not_started' END AS state,
       CASE WHEN state = 'resume' THEN token END AS next_page_token
FROM ids LEFT JOIN counted USING (video_id) LEFT JOIN asked USING (video_id) LEFT JOIN last_page USING (video_id)
