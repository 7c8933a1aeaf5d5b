-- The texts with the label of the keyword vote.
SELECT *,
       CASE WHEN palestine_hits > israel_hits THEN 'Pro-Palestine'
            WHEN israel_hits > palestine_hits THEN 'Pro-Israel'
            ELSE 'Neutral' END AS stance
FROM texts
