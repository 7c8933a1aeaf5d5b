WITH days AS (
    SELECT date, count(*) AS n FROM current_comments WHERE date IS NOT NULL GROUP BY date
), spikes AS (
    SELECT date, n, date - row_number() OVER (ORDER BY date)::INT AS episode
    FROM days AS d
    WHERE n >= 10 AND 28 * n >= 3 * (SELECT coalesce(sum(n), 0) FROM days WHERE date BETWEEN d.date - 28 AND d.date - 1)
), spiking AS (
    SELECT *, count(*) OVER (PARTITION BY episode, video_id) AS of_video FROM current_comments JOIN spikes USING (date)
)
SELECT min(date) AS start_date, max(date) AS end_date, count(*) AS n_comments,
       first(date ORDER BY n DESC, date) AS peak_date, first(video_id ORDER BY of_video DESC, video_id) AS top_video_id
FROM spiking
GROUP BY episode
