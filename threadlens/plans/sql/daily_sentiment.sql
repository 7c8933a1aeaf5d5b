SELECT date, avg(sentiment_score) AS sentiment_score
FROM comment_rows AS c JOIN text_scores AS s ON s.text IS NOT DISTINCT FROM c.text
GROUP BY date
