-- Last-value scores per county on fold 1 over rows with an actual and a prediction.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
spec AS (
    SELECT fold, DATE '2019-08-01' AS train_start, origin,
           CAST(origin + INTERVAL 3 MONTH AS DATE) AS val_start,
           CAST(origin + INTERVAL 5 MONTH AS DATE) AS val_end
    FROM (VALUES (1, DATE '2021-12-01')) AS f(fold, origin)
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
)
SELECT cfips, count(*) AS n,
       avg((p - a) * (p - a)) AS mean_squared_error, avg(abs(p - a)) AS mean_absolute_error,
       100.0 * avg(CASE WHEN abs(a) + abs(p) = 0 THEN 0.0 ELSE 2.0 * abs(p - a) / (abs(a) + abs(p)) END) AS smape
FROM (SELECT cfips, actual AS a, last_value AS p FROM val WHERE actual IS NOT NULL AND last_value IS NOT NULL)
GROUP BY cfips
