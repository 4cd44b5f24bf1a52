-- Last value times each county's tuned multiplier, scored on folds 1-8 (in sample).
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
rows AS (SELECT fold, cfips, actual, last_value FROM val WHERE actual IS NOT NULL AND last_value IS NOT NULL),
nf AS (SELECT fold, count(*) AS nf, count(*) OVER () AS k FROM rows GROUP BY fold),
cand AS (SELECT CAST(t AS INTEGER) AS trial, CAST(1000 + t AS DOUBLE) / 1000.0 AS m FROM range(0, 11) AS r(t)),
loss AS (
    SELECT r.cfips, c.m,
           sum((CASE WHEN abs(r.actual) + abs(c.m * r.last_value) = 0 THEN 0.0
                     ELSE 2.0 * abs(c.m * r.last_value - r.actual) / (abs(r.actual) + abs(c.m * r.last_value)) END)
               / CAST(nf.nf * nf.k AS DOUBLE)) AS loss
    FROM rows r JOIN nf ON nf.fold = r.fold CROSS JOIN cand c
    GROUP BY r.cfips, c.m
),
mult AS (
    SELECT cfips, m AS multiplier FROM (
        SELECT cfips, m, row_number() OVER (PARTITION BY cfips ORDER BY round(loss, 12), m) AS rk FROM loss
    ) WHERE rk = 1
),
tuned AS (SELECT v.*, v.last_value * coalesce(m.multiplier, 1.0) AS pred FROM val v LEFT JOIN mult m ON m.cfips = v.cfips),
scored AS (SELECT fold, actual AS a, pred AS p FROM tuned),
scores AS (SELECT fold, count(p) AS n, count(*) - count(p) AS n_missing,
           avg((p - a) * (p - a)) AS mean_squared_error,
           avg(abs(p - a)) AS mean_absolute_error,
           100.0 * avg(CASE WHEN abs(a) + abs(p) = 0 THEN 0.0 ELSE 2.0 * abs(p - a) / (abs(a) + abs(p)) END) AS smape
    FROM scored WHERE a IS NOT NULL GROUP BY fold)
SELECT s.fold, coalesce(c.n, 0) AS n, coalesce(c.n_missing, 0) AS n_missing,
       c.mean_squared_error, c.mean_absolute_error, c.smape
FROM spec s LEFT JOIN scores c ON c.fold = s.fold
