-- One row per comment row and term in it.
SELECT document, comment_id, fetched_at, term, count(*) AS term_count
FROM (
    SELECT *, unnest(words) AS term
    FROM (SELECT row_number() OVER () AS document, comment_id, fetched_at, words FROM comment_rows)
)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
