SELECT stance, row_number() OVER (PARTITION BY stance ORDER BY ratio DESC, term)::INT AS term_rank,
       term, n_inside, n_outside, ratio
FROM (
    SELECT stance, term, count(DISTINCT comment_id) AS n_inside,
           (sum(n_inside) OVER (PARTITION BY term) - n_inside)::BIGINT AS n_outside,
           (n_inside + 1) / (n_outside + 1) AS ratio
    FROM current_terms
    GROUP BY stance, term
)
WHERE n_inside >= 5
QUALIFY term_rank <= 20
