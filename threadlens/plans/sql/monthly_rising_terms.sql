WITH counts AS (
    SELECT year, month, term, count(DISTINCT comment_id) AS n_comments
    FROM current_terms
    WHERE year IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT later.*, coalesce(earlier.n_comments, 0) AS n_previous, (later.n_comments + 1) / (n_previous + 1) AS growth
    FROM counts AS later
    LEFT JOIN counts AS earlier
        ON earlier.term = later.term AND earlier.year * 12 + earlier.month + 1 = later.year * 12 + later.month
)
SELECT year, month, row_number() OVER (PARTITION BY year, month ORDER BY growth DESC, term)::INT AS term_rank,
       term, n_comments, n_previous, growth
FROM compared
WHERE n_comments >= 3 AND n_comments > n_previous
QUALIFY term_rank <= 10
