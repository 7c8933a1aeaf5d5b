WITH checks AS (
    SELECT 'videos' AS table_name, count(*) AS "rows", count(*) - count(DISTINCT video_id) AS repeated_id,
           count(*) - count(date) AS bad_date, count(*) - count(nullif(channel_title, '')) AS no_channel_title,
           count(*) - count(view_count) AS no_view_count
    FROM video_rows
    UNION ALL BY NAME
    SELECT 'video_comments' AS table_name, count(*) AS "rows", count(*) - count(DISTINCT comment_id) AS repeated_id,
           count(*) - count(date) AS bad_date, count(*) - count(nullif(text, '')) AS no_text,
           count(*) FILTER (video_id NOT IN (SELECT video_id FROM videos)) AS unknown_video
    FROM comment_rows
    UNION ALL BY NAME
    SELECT 'search_hits' AS table_name, count(*) AS "rows", count(*) - count(DISTINCT video_id) AS repeated_id,
           count(*) - count(try_cast(regexp_extract(published_at, '^\d{4}-\d\d-\d\d') AS DATE)) AS bad_date,
           count(*) FILTER (video_id NOT IN (SELECT video_id FROM videos)) AS unknown_video
    FROM search_hits
)
UNPIVOT checks ON COLUMNS(* EXCLUDE (table_name)) INTO NAME check_name VALUE n_rows
