-- Every video row with its time fields.
SELECT v.*, t.* EXCLUDE (published_at)
FROM videos AS v
JOIN times AS t ON t.published_at IS NOT DISTINCT FROM v.published_at
