SELECT year, count(*) AS n_days, avg(polarization) AS mean_polarization,
       CASE WHEN count(DISTINCT volume) > 1 AND count(DISTINCT polarization) > 1
            THEN corr(volume, polarization) END AS correlation
FROM (
    SELECT year, date, count(*) AS volume, count(*) FILTER (stance <> 'Neutral') / count(*) AS polarization
    FROM current_comments
    WHERE date IS NOT NULL
    GROUP BY year, date
)
GROUP BY ROLLUP (year)
