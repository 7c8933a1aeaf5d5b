SELECT year,
       CASE WHEN plain > 0 AND other > 0 THEN 'mixed' WHEN plain > 0 THEN 'plain'
            WHEN other > 0 THEN 'other' ELSE 'none' END AS text_class,
       count(*) AS n_comments, sum(plain)::BIGINT AS plain_letters, sum(other)::BIGINT AS other_letters
FROM (
    SELECT year, len(regexp_extract_all(coalesce(text, ''), '[A-Za-z]')) AS plain,
           len(regexp_extract_all(coalesce(text, ''), '\p{L}')) - plain AS other
    FROM comment_rows
)
GROUP BY ALL
