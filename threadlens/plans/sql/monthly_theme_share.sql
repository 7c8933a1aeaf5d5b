SELECT year, month, theme, count(*) FILTER (mentioned) AS n_mentions, n_mentions / count(*) AS share
FROM (
    SELECT year, month, comment_id, theme, bool_or(contains(clean_text, keyword)) AS mentioned
    FROM current_comments, theme_keywords
    WHERE date IS NOT NULL
    GROUP BY ALL
)
GROUP BY year, month, theme
