WITH phrases AS (
    SELECT comment_id, n_words,
           unnest([words[i : i + n_words - 1] FOR i IN range(1, len(words) - n_words + 2)]) AS parts
    FROM (SELECT comment_id, words, unnest([2, 3]) AS n_words FROM current_comments)
), counts AS (
    SELECT n_words, array_to_string(parts, ' ') AS phrase,
           count(DISTINCT comment_id) AS n_comments, count(*) AS n_occurrences
    FROM phrases
    WHERE parts[1] NOT IN (SELECT word FROM stop_words) AND parts[-1] NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
)
SELECT n_words, row_number() OVER (PARTITION BY n_words ORDER BY n_comments DESC, phrase)::INT AS phrase_rank,
       phrase, n_comments, n_occurrences
FROM counts
QUALIFY phrase_rank <= 100
