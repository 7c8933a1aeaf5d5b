WITH members AS (
    SELECT DISTINCT channel_id, author
    FROM current_comments JOIN current_videos USING (video_id)
    WHERE author <> '' AND channel_id IS NOT NULL
), largest AS (
    SELECT * FROM members
    JOIN (SELECT channel_id, count(*) AS audience FROM members GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 50)
    USING (channel_id)
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, a.audience AS audience_a, b.audience AS audience_b,
       count(*) AS shared_authors, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM largest AS a JOIN largest AS b ON a.author = b.author AND a.channel_id < b.channel_id
GROUP BY 1, 2, 3, 4
