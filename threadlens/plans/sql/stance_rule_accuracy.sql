SELECT hand_stance, stance AS rule_stance, count(*) AS n_comments,
       count(*) / sum(count(*)) OVER (PARTITION BY hand_stance) AS share_of_hand,
       count(*) / sum(count(*)) OVER (PARTITION BY stance) AS share_of_rule
FROM current_comments JOIN comment_labels USING (comment_id)
WHERE hand_stance IS NOT NULL
GROUP BY hand_stance, stance
