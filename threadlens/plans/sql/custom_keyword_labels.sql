WITH leaders AS (
    SELECT text, theme, count(DISTINCT keyword) AS score
    FROM texts JOIN theme_keywords ON contains(clean_text, keyword)
    GROUP BY text, theme
    QUALIFY score = max(score) OVER (PARTITION BY text)
)
SELECT comment_id, fetched_at, CASE WHEN n = 1 THEN theme ELSE 'Neutral' END AS label,
       coalesce(score, 0)::INT AS top_score
FROM video_comments
LEFT JOIN (SELECT text, score, count(*) AS n, min(theme) AS theme FROM leaders GROUP BY text, score) USING (text)
