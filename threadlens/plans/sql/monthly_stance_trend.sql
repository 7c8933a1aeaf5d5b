SELECT year, month, make_date(year, month, 1) AS month_start,
       count(*) FILTER (c.stance = 'Neutral') AS neutral,
       count(*) FILTER (c.stance = 'Pro-Israel') AS pro_israel,
       count(*) FILTER (c.stance = 'Pro-Palestine') AS pro_palestine
FROM comment_rows AS c
GROUP BY year, month
