WITH parsed AS (
    SELECT *, regexp_extract(duration, '^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$',
                             ['d', 'h', 'm', 's']) AS part
    FROM current_videos
), timed AS (
    SELECT *, (('0' || part.d)::BIGINT * 24 + ('0' || part.h)::BIGINT) * 3600
              + ('0' || part.m)::BIGINT * 60 + ('0' || part.s)::BIGINT AS length
    FROM parsed
)
SELECT CASE WHEN length > 1200 THEN 'long' WHEN length >= 240 THEN 'medium'
            WHEN length > 0 THEN 'short' ELSE 'unknown' END AS length_class,
       definition, count(*) AS n_videos, coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(like_count), 0) / nullif(total_views, 0) AS like_rate,
       coalesce(sum(comment_count), 0) / nullif(total_views, 0) AS comment_rate
FROM timed
GROUP BY length_class, definition
