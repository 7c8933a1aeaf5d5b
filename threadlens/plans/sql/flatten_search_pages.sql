SELECT * EXCLUDE (reason) FROM search_items WHERE reason IS NULL
