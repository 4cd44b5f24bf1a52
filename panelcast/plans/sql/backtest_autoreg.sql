-- One-lag autoregression per county and fold, iterated from the origin value to validation months.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
spec AS (
    SELECT fold, DATE '2019-08-01' AS train_start, origin,
           CAST(origin + INTERVAL 3 MONTH AS DATE) AS val_start,
           CAST(origin + INTERVAL 5 MONTH AS DATE) AS val_end
    FROM (VALUES (1, DATE '2021-12-01'), (2, DATE '2022-01-01'), (3, DATE '2022-02-01'), (4, DATE '2022-03-01'), (5, DATE '2022-04-01'), (6, DATE '2022-05-01'), (7, DATE '2022-06-01'), (8, DATE '2022-07-01')) AS f(fold, origin)
),
split AS (
    SELECT s.fold, s.origin, p.row_id, p.cfips, p.first_day_of_month, p.microbusiness_density,
           CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 'validation' ELSE 'train' END AS role,
           CAST(date_diff('month', s.origin, p.first_day_of_month) AS INTEGER) AS horizon
    FROM spec s JOIN panel p
      ON p.first_day_of_month BETWEEN s.train_start AND s.origin
      OR p.first_day_of_month BETWEEN s.val_start AND s.val_end
),
ar_pairs AS (
    SELECT fold, cfips, first_day_of_month, microbusiness_density AS y,
           lag(microbusiness_density) OVER w AS x, lag(first_day_of_month) OVER w AS pm
    FROM split WHERE role = 'train'
    WINDOW w AS (PARTITION BY fold, cfips ORDER BY first_day_of_month)
),
ar_fit AS (
    SELECT fold, cfips, regr_slope(y, x) AS b, regr_intercept(y, x) AS c
    FROM ar_pairs
    WHERE y IS NOT NULL AND x IS NOT NULL AND date_diff('month', pm, first_day_of_month) = 1
    GROUP BY fold, cfips
    HAVING count(*) >= 2 AND min(x) < max(x)
),
ar_origin AS (SELECT fold, cfips, microbusiness_density AS v0 FROM split WHERE first_day_of_month = origin),
ar_pred AS (
    SELECT f.fold, f.cfips, CAST(s.origin + to_months(h.horizon) AS DATE) AS first_day_of_month, h.horizon,
           CASE h.horizon
               WHEN 3 THEN f.c + f.b * (f.c + f.b * (f.c + f.b * o.v0))
               WHEN 4 THEN f.c + f.b * (f.c + f.b * (f.c + f.b * (f.c + f.b * o.v0)))
               WHEN 5 THEN f.c + f.b * (f.c + f.b * (f.c + f.b * (f.c + f.b * (f.c + f.b * o.v0))))
           END AS prediction
    FROM ar_fit f
    JOIN ar_origin o ON o.fold = f.fold AND o.cfips = f.cfips
    JOIN spec s ON s.fold = f.fold
    CROSS JOIN (VALUES (3), (4), (5)) AS h(horizon)
)
SELECT fold, cfips, first_day_of_month, horizon, prediction FROM ar_pred WHERE prediction IS NOT NULL
