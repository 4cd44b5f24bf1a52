-- One-lag autoregression per county on all months to 2022-12, iterated from the 2022-12 density.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
pairs AS (
    SELECT cfips, first_day_of_month, microbusiness_density AS y,
           lag(microbusiness_density) OVER w AS x, lag(first_day_of_month) OVER w AS pm
    FROM panel WHERE first_day_of_month <= DATE '2022-12-01'
    WINDOW w AS (PARTITION BY cfips ORDER BY first_day_of_month)
),
fit AS (
    SELECT cfips, regr_slope(y, x) AS b, regr_intercept(y, x) AS c FROM pairs
    WHERE y IS NOT NULL AND x IS NOT NULL AND date_diff('month', pm, first_day_of_month) = 1
    GROUP BY cfips HAVING count(*) >= 2 AND min(x) < max(x)
),
o AS (SELECT cfips, microbusiness_density AS v0 FROM panel WHERE first_day_of_month = DATE '2022-12-01'),
v AS (
    SELECT f.row_id, f.cfips, CAST(date_diff('month', DATE '2022-12-01', f.first_day_of_month) AS INTEGER) AS h
    FROM forecast_frame f WHERE f.first_day_of_month > DATE '2022-12-01'
)
SELECT v.row_id,
       CASE v.h
           WHEN 1 THEN fit.c + fit.b * o.v0
           WHEN 2 THEN fit.c + fit.b * (fit.c + fit.b * o.v0)
           WHEN 3 THEN fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * o.v0))
           WHEN 4 THEN fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * o.v0)))
           WHEN 5 THEN fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * o.v0))))
           WHEN 6 THEN fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * (fit.c + fit.b * o.v0)))))
       END AS microbusiness_density
FROM v LEFT JOIN fit ON fit.cfips = v.cfips LEFT JOIN o ON o.cfips = v.cfips
