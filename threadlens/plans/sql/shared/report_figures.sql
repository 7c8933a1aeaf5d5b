-- The report's figures for the stored corpus and for the corpus collected from the raw pages.
WITH v AS (
    SELECT r.*, strftime(date, '%Y-%m') AS period
    FROM (
        SELECT 'stored' AS corpus, published_at, channel_title, view_count FROM videos
        UNION ALL SELECT 'collected', published_at, channel_title, view_count FROM collected_videos
    ) AS r
    JOIN times AS t ON t.published_at IS NOT DISTINCT FROM r.published_at
), c AS (
    SELECT corpus, date, stance, sentiment_score
    FROM (
        SELECT 'stored' AS corpus, published_at, text FROM video_comments
        UNION ALL SELECT 'collected', published_at, text FROM collected_comments
    ) AS r
    JOIN times AS t ON t.published_at IS NOT DISTINCT FROM r.published_at
    JOIN text_stances AS s ON s.text IS NOT DISTINCT FROM r.text
    JOIN text_scores AS p ON p.text IS NOT DISTINCT FROM r.text
), corpora AS (SELECT unnest(['stored', 'collected']) AS corpus)
SELECT corpus, 'counts' AS section, NULL AS period, 'videos' AS label, count(v.corpus)::DOUBLE AS value
FROM corpora LEFT JOIN v USING (corpus) GROUP BY corpus
UNION ALL SELECT corpus, 'counts', NULL, 'comments', count(c.corpus)
FROM corpora LEFT JOIN c USING (corpus) GROUP BY corpus
UNION ALL SELECT corpus, 'monthly_videos', period, NULL, count(*) FROM v GROUP BY corpus, period
UNION ALL SELECT corpus, 'stance', NULL, stance, count(*) FROM c GROUP BY corpus, stance
UNION ALL SELECT corpus, 'top_stance', NULL, stance, count(*) FROM c GROUP BY corpus, stance
QUALIFY row_number() OVER (PARTITION BY corpus ORDER BY count(*) DESC, stance) = 1
UNION ALL SELECT corpus, 'monthly_stance', strftime(date, '%Y-%m'), label, count(*) FILTER (stance = label)
FROM (SELECT *, unnest(['Neutral', 'Pro-Israel', 'Pro-Palestine']) AS label FROM c) GROUP BY ALL
UNION ALL SELECT corpus, 'daily_sentiment', date::VARCHAR, NULL, avg(sentiment_score) FROM c GROUP BY corpus, date
UNION ALL SELECT corpus, 'top_channels', NULL, channel_title, sum(view_count) FROM v GROUP BY corpus, channel_title
QUALIFY row_number() OVER (
    PARTITION BY corpus ORDER BY sum(view_count) DESC NULLS LAST, channel_title NULLS FIRST) <= 10
