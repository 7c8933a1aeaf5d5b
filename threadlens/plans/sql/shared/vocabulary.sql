-- The 5,000 commonest terms of at least two comment rows.
SELECT term, (row_number() OVER (ORDER BY sum(d.term_count) DESC, term) - 1)::INT AS term_id,
       sum(d.term_count)::BIGINT AS term_count, count(*) AS doc_count
FROM document_terms AS d
GROUP BY term
HAVING count(*) >= 2
QUALIFY term_id < 5000
