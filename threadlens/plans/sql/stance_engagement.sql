SELECT year, stance, count(*) AS n_comments, sum(likes)::BIGINT AS total_likes,
       list(likes ORDER BY likes)[(count(*) + 1) // 2] AS median_likes,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS comment_share,
       sum(likes) / nullif(sum(sum(likes)) OVER (PARTITION BY year), 0) AS like_share
FROM (SELECT year, stance, coalesce(like_count, 0) AS likes FROM current_comments)
GROUP BY year, stance
