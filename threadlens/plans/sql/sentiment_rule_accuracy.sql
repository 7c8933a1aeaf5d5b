SELECT hand_tone, rule_tone, count(*) AS n_comments,
       count(*) / sum(count(*)) OVER (PARTITION BY hand_tone) AS share_of_hand,
       count(*) / sum(count(*)) OVER (PARTITION BY rule_tone) AS share_of_rule
FROM (
    SELECT hand_tone, ['negative', 'neutral', 'positive'][sign(round(sentiment_score, 9)) + 2] AS rule_tone
    FROM current_comments AS c
    JOIN comment_labels USING (comment_id)
    JOIN text_scores AS s ON s.text IS NOT DISTINCT FROM c.text
    WHERE hand_tone IS NOT NULL
)
GROUP BY hand_tone, rule_tone
