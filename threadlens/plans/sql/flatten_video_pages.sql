SELECT * EXCLUDE (reason) FROM video_items WHERE reason IS NULL
