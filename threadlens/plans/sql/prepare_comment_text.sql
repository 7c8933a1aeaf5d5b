SELECT comment_id, fetched_at, clean_text, tokens AS words,
       [token FOR token IN tokens IF NOT list_contains(stop, token)] AS filtered_words
FROM (
    SELECT *, regexp_replace(clean_text, '[\s\x0b]+$', '') AS trimmed,
           CASE WHEN trimmed = '' AND clean_text <> '' THEN []
                ELSE string_split_regex(trimmed, '[\s\x0b]') END AS tokens,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stop
    FROM comment_rows
)
