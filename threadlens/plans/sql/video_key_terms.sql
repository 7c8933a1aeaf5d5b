SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY round(tf_idf, 6) DESC, term)::INT AS term_rank,
       term, term_count, tf_idf
FROM (
    SELECT video_id, term, count(*) AS term_count,
           term_count * ln(((SELECT count(DISTINCT video_id) FROM current_comments) + 1)
                           / (count(*) OVER (PARTITION BY term) + 1)) AS tf_idf
    FROM current_terms
    GROUP BY video_id, term
)
QUALIFY term_rank <= 5
