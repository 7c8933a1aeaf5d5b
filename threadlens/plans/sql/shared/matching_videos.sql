-- The current videos that hold every word of the search phrase.
SELECT * FROM current_videos
WHERE list_bool_and([contains(lower(concat(title, ' ', description)), word)
                     FOR word IN ['israel', 'palestine', 'conflict']])
