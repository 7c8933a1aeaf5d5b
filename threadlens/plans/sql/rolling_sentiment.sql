WITH scored AS (
    SELECT date AS written, sentiment_score
    FROM current_comments AS c JOIN text_scores AS s ON s.text IS NOT DISTINCT FROM c.text
), days AS (
    SELECT unnest(generate_series(min(written), max(written), INTERVAL 1 DAY))::DATE AS date FROM scored
)
SELECT date, count(*) FILTER (written = date) AS n_comments,
       avg(sentiment_score) FILTER (written > date - 7) AS week_score,
       avg(sentiment_score) FILTER (written <= date - 7) AS baseline_score
FROM days LEFT JOIN scored ON written BETWEEN date - 34 AND date
GROUP BY date
