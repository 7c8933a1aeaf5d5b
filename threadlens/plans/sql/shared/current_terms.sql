-- One row per occurrence of a term in a current comment.
SELECT * FROM (SELECT comment_id, video_id, stance, year, month, unnest(words) AS term FROM current_comments)
WHERE term NOT IN (SELECT word FROM stop_words)
