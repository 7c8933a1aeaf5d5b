WITH removed AS (
    SELECT video_id FROM comment_pages WHERE http_status IN (200, 403, 404)
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, page_id DESC) = 1
        AND http_status = 404
), orphans AS (
    SELECT comment_id FROM video_comments
    GROUP BY comment_id HAVING bool_and(video_id IN (FROM removed))
), stored (table_name, record_id, purged) AS (
    SELECT 'videos', video_id, video_id IN (FROM removed) FROM videos
    UNION ALL SELECT 'search_hits', video_id, video_id IN (FROM removed) FROM search_hits
    UNION ALL SELECT 'video_comments', comment_id, video_id IN (FROM removed) FROM video_comments
    UNION ALL SELECT 'comment_labels', comment_id, comment_id IN (FROM orphans) FROM comment_labels
)
SELECT table_name, record_id, count(*) AS rows_before, count(*) FILTER (NOT purged) AS rows_after
FROM stored GROUP BY ALL
