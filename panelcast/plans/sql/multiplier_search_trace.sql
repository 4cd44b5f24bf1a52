-- Best mean SMAPE found so far after each uniform multiplier trial.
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
lv AS (
    SELECT fold, cfips, arg_max(microbusiness_density, first_day_of_month) AS last_value
    FROM split WHERE role = 'train' AND microbusiness_density IS NOT NULL
    GROUP BY fold, cfips
),
val AS (
    SELECT v.fold, v.origin, v.cfips, v.first_day_of_month, v.horizon, v.microbusiness_density AS actual, l.last_value
    FROM split v LEFT JOIN lv l ON l.fold = v.fold AND l.cfips = v.cfips
    WHERE v.role = 'validation'
),
cand AS (SELECT CAST(t AS INTEGER) AS trial, CAST(1000 + t AS DOUBLE) / 1000.0 AS m FROM range(0, 11) AS r(t)),
per_fold AS (
    SELECT c.trial, v.fold,
           100.0 * avg(CASE WHEN abs(v.actual) + abs(c.m * v.last_value) = 0 THEN 0.0
                            ELSE 2.0 * abs(c.m * v.last_value - v.actual) / (abs(v.actual) + abs(c.m * v.last_value)) END) AS smape
    FROM val v CROSS JOIN cand c
    WHERE v.actual IS NOT NULL AND v.last_value IS NOT NULL
    GROUP BY c.trial, v.fold
),
trials AS (SELECT trial, avg(smape) AS smape FROM per_fold GROUP BY trial)
SELECT trial, smape, min(smape) OVER (ORDER BY trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_smape FROM trials
