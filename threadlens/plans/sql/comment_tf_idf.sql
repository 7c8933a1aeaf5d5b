SELECT comment_id, fetched_at, term, d.term_count::INT AS term_count,
       d.term_count * ln(((SELECT count(*) FROM video_comments) + 1) / (doc_count + 1)) AS tf_idf
FROM document_terms AS d JOIN vocabulary USING (term)
