SELECT year, month, count(*) AS count
FROM video_rows
WHERE date IS NOT NULL
GROUP BY ALL
ORDER BY year, month
LIMIT 5
