SELECT stance, count(*) AS count FROM comment_rows GROUP BY stance ORDER BY count DESC, stance LIMIT 1
