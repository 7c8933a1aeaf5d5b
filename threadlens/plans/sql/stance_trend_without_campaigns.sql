SELECT year, month, stance, count(*) AS n_comments, count(*) FILTER (n_authors IS NULL) AS n_organic
FROM current_comments LEFT JOIN campaigns USING (message)
GROUP BY year, month, stance
