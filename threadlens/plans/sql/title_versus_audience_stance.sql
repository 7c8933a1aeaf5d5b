SELECT t.stance AS title_stance, c.stance AS comment_stance, count(*) AS n_comments,
       count(DISTINCT video_id) AS n_videos, count(*) / sum(count(*)) OVER (PARTITION BY t.stance) AS share
FROM current_comments AS c
JOIN current_videos AS v USING (video_id)
JOIN text_stances AS t ON t.text IS NOT DISTINCT FROM v.title
GROUP BY t.stance, c.stance
