SELECT * EXCLUDE (reason) FROM comment_items WHERE reason IS NULL
