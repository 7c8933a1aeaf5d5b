SELECT comment_id, fetched_at, lag(fetched_at) OVER fetches AS previous_fetched_at,
       lag(stance) OVER fetches AS previous_stance, stance
FROM (SELECT DISTINCT comment_id, fetched_at, text, stance FROM comment_rows)
WINDOW fetches AS (PARTITION BY comment_id ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND text IS DISTINCT FROM lag(text) OVER fetches
