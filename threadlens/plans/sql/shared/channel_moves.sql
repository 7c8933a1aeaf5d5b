-- How often an author's next comment is on another channel.
SELECT source, target, count(*) AS weight
FROM (
    SELECT lag(channel_id) OVER (PARTITION BY author ORDER BY c.time, comment_id) AS source, channel_id AS target
    FROM current_comments AS c JOIN current_videos USING (video_id)
    WHERE author <> '' AND channel_id IS NOT NULL AND c.time IS NOT NULL
)
WHERE source <> target
GROUP BY ALL
