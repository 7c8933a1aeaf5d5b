SELECT row_number() OVER (ORDER BY sum(view_count) DESC NULLS LAST, channel_title NULLS FIRST)::INT AS channel_rank,
       channel_title, sum(view_count)::BIGINT AS total_views, count(*) AS video_count
FROM videos
GROUP BY channel_title
QUALIFY channel_rank <= 10
