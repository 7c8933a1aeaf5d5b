SELECT keyword, side, count(clean_text) AS n_matches,
       count(*) FILTER (regexp_matches(clean_text, '(^|[^a-z])' || keyword || '([^a-z]|$)')) AS n_whole_word,
       count(*) FILTER (sign(palestine_hits - israel_hits)
                        <> sign(palestine_hits - israel_hits + if(side = 'Pro-Israel', 1, -1))) AS n_decisive
FROM stance_keywords LEFT JOIN comment_rows ON contains(clean_text, keyword)
GROUP BY ALL
