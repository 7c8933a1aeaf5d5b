SELECT comment_id, fetched_at, n_hits, sentiment_score
FROM video_comments AS c JOIN text_scores AS s ON s.text IS NOT DISTINCT FROM c.text
