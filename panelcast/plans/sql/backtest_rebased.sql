-- Last value times old over new adult population, scored per fold.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
spec AS (
    SELECT fold, DATE '2019-08-01' AS train_start, origin,
           CAST(origin + INTERVAL 3 MONTH AS DATE) AS val_start,
           CAST(origin + INTERVAL 5 MONTH AS DATE) AS val_end
    FROM (VALUES (1, DATE '2021-12-01'), (2, DATE '2022-01-01'), (3, DATE '2022-02-01'), (4, DATE '2022-03-01'), (5, DATE '2022-04-01'), (6, DATE '2022-05-01'), (7, DATE '2022-06-01'), (8, DATE '2022-07-01'), (9, DATE '2019-12-01'), (10, DATE '2020-12-01'), (11, DATE '2021-12-01')) AS f(fold, origin)
),
split AS (
    SELECT s.fold, s.origin, p.row_id, p.cfips, p.first_day_of_month, p.microbusiness_density,
           CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 'validation' ELSE 'train' END AS role,
           CAST(date_diff('month', s.origin, p.first_day_of_month) AS INTEGER) AS horizon
    FROM spec s JOIN panel p
      ON p.first_day_of_month BETWEEN s.train_start AND s.origin
      OR p.first_day_of_month BETWEEN s.val_start AND s.val_end
),
pop AS (
    SELECT DISTINCT CAST(regexp_extract(GEO_ID, 'US([0-9]+)$', 1) AS BIGINT) AS cfips, vintage_year AS year,
           CAST(S0101_C01_026E AS BIGINT) AS adults
    FROM population_vintages
    WHERE regexp_matches(S0101_C01_026E, '^[0-9]+$') AND regexp_matches(GEO_ID, 'US[0-9]+$')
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
tr AS (
    SELECT fold, cfips, first_day_of_month, microbusiness_density AS d,
           row_number() OVER (PARTITION BY fold, cfips ORDER BY first_day_of_month DESC) AS rn
    FROM split WHERE role = 'train'
),
steps AS (
    SELECT fold, cfips, d - lead(d) OVER w AS step, lead(first_day_of_month) OVER w AS prev_month
    FROM tr WHERE rn <= 5
    WINDOW w AS (PARTITION BY fold, cfips ORDER BY first_day_of_month DESC)
),
trend AS (
    SELECT fold, cfips,
           CASE WHEN coalesce(bool_and(coalesce(step > 0, false)) FILTER (WHERE prev_month IS NOT NULL), true) THEN 'up'
                WHEN coalesce(bool_and(coalesce(step < 0, false)) FILTER (WHERE prev_month IS NOT NULL), false) THEN 'down'
                ELSE 'mixed' END AS trend
    FROM steps GROUP BY fold, cfips
),
variants AS (
    SELECT v.*, t.trend,
           v.last_value * (CASE WHEN year(v.origin) = year(v.first_day_of_month) THEN 1.0
                WHEN po.adults > 0 AND pt.adults > 0 THEN CAST(po.adults AS DOUBLE) / CAST(pt.adults AS DOUBLE) END) AS rebased,
           v.last_value * (CASE WHEN year(v.origin) = year(v.first_day_of_month) THEN 1.0
                WHEN po.adults > 0 AND pt.adults > 0 THEN CAST(po.adults AS DOUBLE) / CAST(pt.adults AS DOUBLE) END) * CAST((CASE WHEN t.trend = 'up' AND v.horizon = 3 THEN 1.010 WHEN t.trend = 'up' AND v.horizon = 4 THEN 1.015
                WHEN t.trend = 'up' AND v.horizon = 5 THEN 1.015
                WHEN t.trend = 'down' AND v.horizon = 3 THEN 0.998 WHEN t.trend = 'down' AND v.horizon = 4 THEN 0.994
                WHEN t.trend = 'down' AND v.horizon = 5 THEN 0.990
                WHEN t.trend = 'mixed' AND v.horizon IN (3, 4, 5) THEN 1.010 ELSE 1.0 END) AS DOUBLE) AS trend_weighted
    FROM val v
    LEFT JOIN trend t ON t.fold = v.fold AND t.cfips = v.cfips
    LEFT JOIN pop po ON po.cfips = v.cfips AND po.year = year(v.origin) - 2
    LEFT JOIN pop pt ON pt.cfips = v.cfips AND pt.year = year(v.first_day_of_month) - 2
),
scored AS (SELECT fold, actual AS a, rebased AS p FROM variants),
scores AS (SELECT fold, count(p) AS n, count(*) - count(p) AS n_missing,
           avg((p - a) * (p - a)) AS mean_squared_error,
           avg(abs(p - a)) AS mean_absolute_error,
           100.0 * avg(CASE WHEN abs(a) + abs(p) = 0 THEN 0.0 ELSE 2.0 * abs(p - a) / (abs(a) + abs(p)) END) AS smape
    FROM scored WHERE a IS NOT NULL GROUP BY fold)
SELECT s.fold, coalesce(c.n, 0) AS n, coalesce(c.n_missing, 0) AS n_missing,
       c.mean_squared_error, c.mean_absolute_error, c.smape
FROM spec s LEFT JOIN scores c ON c.fold = s.fold
