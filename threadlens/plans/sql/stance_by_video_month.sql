SELECT v.year, v.month, count(DISTINCT video_id) AS n_videos,
       count(*) FILTER (c.stance = 'Neutral') AS neutral,
       count(*) FILTER (c.stance = 'Pro-Israel') AS pro_israel,
       count(*) FILTER (c.stance = 'Pro-Palestine') AS pro_palestine
FROM current_comments AS c LEFT JOIN current_videos AS v USING (video_id)
GROUP BY ALL
