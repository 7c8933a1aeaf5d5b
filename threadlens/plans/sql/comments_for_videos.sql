SELECT * FROM video_comments WHERE video_id IN (SELECT video_id FROM search_hits)
