-- Each video's latest fetch.
SELECT * FROM video_rows
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC) = 1
