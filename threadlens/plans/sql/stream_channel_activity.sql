SELECT channel_id, to_timestamp(slot * 21600) AS window_start,
       count(*) AS n_comments, coalesce(sum(likes), 0)::BIGINT AS total_likes
FROM (
    SELECT channel_id, c.like_count AS likes, floor(epoch(c.time) / 21600) - unnest([0, 1, 2, 3]) AS slot
    FROM comment_rows AS c JOIN current_videos USING (video_id)
    WHERE channel_id IS NOT NULL AND c.time IS NOT NULL
)
GROUP BY channel_id, slot
HAVING n_comments >= 10
