SELECT year, month, stance, count(*) AS count FROM comment_rows GROUP BY ALL
