SELECT stance, count(*) AS count FROM comment_rows GROUP BY stance
