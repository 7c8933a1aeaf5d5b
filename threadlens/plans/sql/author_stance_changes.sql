WITH yearly AS (
    SELECT author, year,
           CASE sign(count(*) FILTER (stance = 'Pro-Palestine') - count(*) FILTER (stance = 'Pro-Israel'))
               WHEN 1 THEN 'Pro-Palestine' WHEN -1 THEN 'Pro-Israel' ELSE 'Neutral' END AS side
    FROM current_comments
    WHERE author <> '' AND year IS NOT NULL
    GROUP BY author, year
)
SELECT later.year, coalesce(earlier.side, 'Absent') AS from_stance, later.side AS to_stance, count(*) AS n_authors
FROM yearly AS later
LEFT JOIN yearly AS earlier ON earlier.author = later.author AND earlier.year = later.year - 1
GROUP BY ALL
