-- Each text's lexicon hits and their mean.
SELECT text, count(polar.word)::INT AS n_hits,
       coalesce(avg(greatest(-1, least(1, polar.weight * coalesce(boost.weight, 1)))
                    * CASE WHEN negator.word IS NULL THEN 1 ELSE -0.5 END)
                FILTER (polar.word IS NOT NULL), 0) AS sentiment_score
FROM (SELECT text, words, unnest(range(1, len(words) + 2)) AS i FROM texts) AS token
LEFT JOIN sentiment_lexicon AS polar ON polar.kind = 'polarity' AND polar.word = words[i]
LEFT JOIN sentiment_lexicon AS boost ON boost.kind = 'intensifier' AND boost.word = words[i - 1]
LEFT JOIN sentiment_lexicon AS negator
    ON negator.kind = 'negator' AND negator.word = words[greatest(i - 1 - (boost.word IS NOT NULL)::INT, 0)]
GROUP BY text
