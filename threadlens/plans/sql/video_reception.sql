SELECT video_id, title, view_count, count(comment_id) AS n_comments,
       count(*) FILTER (c.stance = 'Neutral') AS neutral,
       count(*) FILTER (c.stance = 'Pro-Israel') AS pro_israel,
       count(*) FILTER (c.stance = 'Pro-Palestine') AS pro_palestine,
       avg(sentiment_score) AS mean_sentiment
FROM current_videos
LEFT JOIN (
    SELECT * FROM current_comments AS c JOIN text_scores AS s ON s.text IS NOT DISTINCT FROM c.text
) AS c USING (video_id)
GROUP BY ALL
