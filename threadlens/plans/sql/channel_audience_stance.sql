SELECT channel_id, c.year,
       count(*) FILTER (c.stance = 'Neutral') AS neutral,
       count(*) FILTER (c.stance = 'Pro-Israel') AS pro_israel,
       count(*) FILTER (c.stance = 'Pro-Palestine') AS pro_palestine,
       count(DISTINCT nullif(author, '')) AS n_authors
FROM current_comments AS c LEFT JOIN current_videos USING (video_id)
GROUP BY ALL
