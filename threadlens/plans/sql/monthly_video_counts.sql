SELECT year, month, count(*) AS count FROM video_rows GROUP BY ALL
