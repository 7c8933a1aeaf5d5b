SELECT unnest(['count', 'mean', 'stddev', 'min', '25%', '50%', '75%', 'max']) AS summary, unnest(COLUMNS(*))
FROM (
    SELECT [count(COLUMNS(*)), avg(COLUMNS(*)), stddev_samp(COLUMNS(*)), min(COLUMNS(*)),
            quantile_disc(COLUMNS(*), 0.25), quantile_disc(COLUMNS(*), 0.5), quantile_disc(COLUMNS(*), 0.75),
            max(COLUMNS(*))]::DOUBLE[] AS "\0"
    FROM (SELECT view_count, like_count, comment_count FROM videos)
)
