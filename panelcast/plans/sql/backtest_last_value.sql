-- Last-value forecast scored per fold: MSE, MAE and SMAPE over validation rows with an actual.
WITH panel AS (
    SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
),
spec AS (
    SELECT fold, DATE '2019-08-01' AS train_start, origin,
           CAST(origin + INTERVAL 3 MONTH AS DATE) AS val_start,
           CAST(origin + INTERVAL 5 MONTH AS DATE) AS val_end
    FROM (VALUES (1, DATE '2021-12-01'), (2, DATE '2022-01-01'), (3, DATE '2022-02-01'),
                 (4, DATE '2022-03-01'), (5, DATE '2022-04-01'), (6, DATE '2022-05-01'),
                 (7, DATE '2022-06-01'), (8, DATE '2022-07-01'), (9, DATE '2019-12-01'),
                 (10, DATE '2020-12-01'), (11, DATE '2021-12-01')) AS f(fold, origin)
),
last_values AS (
    SELECT s.fold, p.cfips, arg_max(p.microbusiness_density, p.first_day_of_month) AS last_value
    FROM spec s JOIN panel p ON p.first_day_of_month BETWEEN s.train_start AND s.origin
    WHERE p.microbusiness_density IS NOT NULL
    GROUP BY s.fold, p.cfips
),
scored AS (
    SELECT s.fold, p.microbusiness_density AS a, l.last_value AS p
    FROM spec s
    JOIN panel p ON p.first_day_of_month BETWEEN s.val_start AND s.val_end
    LEFT JOIN last_values l ON l.fold = s.fold AND l.cfips = p.cfips
    WHERE p.microbusiness_density IS NOT NULL
),
scores AS (
    SELECT fold, count(p) AS n, count(*) - count(p) AS n_missing,
           avg((p - a) * (p - a)) AS mean_squared_error,
           avg(abs(p - a)) AS mean_absolute_error,
           100.0 * avg(CASE WHEN abs(a) + abs(p) = 0 THEN 0.0 ELSE 2.0 * abs(p - a) / (abs(a) + abs(p)) END) AS smape
    FROM scored GROUP BY fold
)
SELECT s.fold, coalesce(c.n, 0) AS n, coalesce(c.n_missing, 0) AS n_missing,
       c.mean_squared_error, c.mean_absolute_error, c.smape
FROM spec s LEFT JOIN scores c ON c.fold = s.fold
ORDER BY s.fold
