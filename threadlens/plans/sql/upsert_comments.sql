SELECT * FROM merged_comments
