-- Each comment's latest fetch.
SELECT * FROM comment_rows
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
