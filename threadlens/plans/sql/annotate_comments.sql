SELECT video_id, comment_id, fetched_at, date, year, month, stance, sentiment_score
FROM comment_rows AS c JOIN text_scores AS s ON s.text IS NOT DISTINCT FROM c.text
