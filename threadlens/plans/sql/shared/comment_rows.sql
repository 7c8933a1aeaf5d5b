-- Every comment row with its text and time fields.
SELECT c.*, s.* EXCLUDE (text), t.* EXCLUDE (published_at),
       CASE WHEN len(words) >= 5 THEN array_to_string(words, ' ') END AS message
FROM video_comments AS c
JOIN text_stances AS s ON s.text IS NOT DISTINCT FROM c.text
JOIN times AS t ON t.published_at IS NOT DISTINCT FROM c.published_at
