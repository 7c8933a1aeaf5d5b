SELECT video_id, v.video_id IS NOT NULL AS has_details, title, view_count,
       count(comment_id) AS n_comments, coalesce(sum(c.like_count), 0)::BIGINT AS comment_likes
FROM collected_videos AS v FULL JOIN collected_comments AS c USING (video_id)
GROUP BY ALL
