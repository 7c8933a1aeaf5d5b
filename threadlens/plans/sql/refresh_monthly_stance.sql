SELECT year, month, stance, count(*) AS n_comments
FROM merged_comments AS c
JOIN text_stances AS s ON s.text IS NOT DISTINCT FROM c.text
JOIN times AS t ON t.published_at IS NOT DISTINCT FROM c.published_at
GROUP BY ALL
