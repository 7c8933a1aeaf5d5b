SELECT date, count(*) AS n_records, avg(sentiment_score) AS sentiment_score
FROM (SELECT DISTINCT comment_id, fetched_at, date, text FROM comment_rows) AS c
JOIN text_scores AS s ON s.text IS NOT DISTINCT FROM c.text
GROUP BY date
