WITH RECURSIVE nodes AS (
    SELECT channel_id, count(*) OVER () AS n,
           (SELECT sum(weight) FROM channel_moves WHERE source = channel_id) AS sent
    FROM (SELECT DISTINCT channel_id FROM current_videos WHERE channel_id IS NOT NULL)
), shares AS (
    SELECT source, target, weight / sent AS share, n FROM channel_moves JOIN nodes ON source = channel_id
    UNION ALL
    SELECT a.channel_id, b.channel_id, if(a.sent IS NULL, 1 / a.n, 0), a.n
    FROM nodes AS a JOIN nodes AS b ON a.sent IS NULL OR a.channel_id = b.channel_id
), ranks AS (
    SELECT 0 AS iteration, channel_id, 1 / n AS influence FROM nodes
    UNION ALL
    SELECT iteration + 1, target, 0.15 / n + 0.85 * sum(influence * share)
    FROM ranks JOIN shares ON source = channel_id
    WHERE iteration < 20
    GROUP BY iteration, target, n
)
SELECT channel_id, (SELECT coalesce(sum(weight), 0) FROM channel_moves WHERE target = channel_id)::BIGINT AS moves_in,
       influence
FROM ranks
WHERE iteration = 20
