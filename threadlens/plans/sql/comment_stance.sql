SELECT comment_id, fetched_at, palestine_hits, israel_hits, stance FROM comment_rows
