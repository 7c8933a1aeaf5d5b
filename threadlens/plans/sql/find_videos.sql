SELECT video_id, row_number() OVER (ORDER BY time DESC, video_id)::INT AS result_rank,
       title, channel_title, time AS published_time
FROM matching_videos
WHERE time BETWEEN TIMESTAMPTZ '2023-01-01T00:00:00Z' AND TIMESTAMPTZ '2023-12-31T23:59:59Z'
QUALIFY result_rank <= 50
