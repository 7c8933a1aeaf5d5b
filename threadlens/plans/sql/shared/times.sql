-- Every distinct publication time with its date as written and its instant.
SELECT *, year(date)::INT AS year, month(date)::INT AS month,
       year(make_timestamp(epoch_us(time)))::INT AS utc_year
FROM (
    SELECT published_at,
           try_cast(regexp_extract(published_at, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
           try_cast(regexp_extract(regexp_replace(published_at, '(T\d\d:\d\d)([Z+-])', '\1:00\2'),
                                   '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$')
                    AS TIMESTAMPTZ) AS time
    FROM (
        SELECT published_at FROM video_comments
        UNION SELECT published_at FROM videos
        UNION SELECT published_at FROM comment_items
        UNION SELECT published_at FROM video_items
    )
)
