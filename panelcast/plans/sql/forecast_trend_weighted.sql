-- Final forecast from 2022-12: last value, rebased to the new year's adults, weighted by trend and horizon.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
pop AS (
    SELECT DISTINCT CAST(regexp_extract(GEO_ID, 'US([0-9]+)$', 1) AS BIGINT) AS cfips, vintage_year AS year,
           CAST(S0101_C01_026E AS BIGINT) AS adults
    FROM population_vintages
    WHERE regexp_matches(S0101_C01_026E, '^[0-9]+$') AND regexp_matches(GEO_ID, 'US[0-9]+$')
),
nn AS (
    SELECT cfips, first_day_of_month, microbusiness_density AS d,
           row_number() OVER (PARTITION BY cfips ORDER BY first_day_of_month DESC) AS rn
    FROM panel WHERE microbusiness_density IS NOT NULL
),
steps AS (
    SELECT cfips, rn, d, d - lead(d) OVER w AS step, lead(first_day_of_month) OVER w AS prev_month
    FROM nn WHERE rn <= 5 WINDOW w AS (PARTITION BY cfips ORDER BY first_day_of_month DESC)
),
per AS (
    SELECT cfips, max(d) FILTER (WHERE rn = 1) AS p,
           CASE WHEN coalesce(bool_and(step > 0) FILTER (WHERE prev_month IS NOT NULL), true) THEN 'up'
                WHEN coalesce(bool_and(step < 0) FILTER (WHERE prev_month IS NOT NULL), false) THEN 'down'
                ELSE 'mixed' END AS trend
    FROM steps GROUP BY cfips
),
v AS (
    SELECT f.row_id, f.cfips, f.first_day_of_month, DATE '2022-12-01' AS origin,
           CAST(date_diff('month', DATE '2022-12-01', f.first_day_of_month) AS INTEGER) AS horizon, per.p, per.trend
    FROM forecast_frame f LEFT JOIN per ON per.cfips = f.cfips
)
SELECT v.row_id,
       CASE WHEN v.horizon <= 0 THEN v.p
            ELSE v.p * (CASE WHEN year(v.origin) = year(v.first_day_of_month) THEN 1.0
                WHEN po.adults > 0 AND pt.adults > 0 THEN CAST(po.adults AS DOUBLE) / CAST(pt.adults AS DOUBLE) END) * CAST((CASE WHEN v.trend = 'up' AND v.horizon = 3 THEN 1.010 WHEN v.trend = 'up' AND v.horizon = 4 THEN 1.015
                WHEN v.trend = 'up' AND v.horizon = 5 THEN 1.015
                WHEN v.trend = 'down' AND v.horizon = 3 THEN 0.998 WHEN v.trend = 'down' AND v.horizon = 4 THEN 0.994
                WHEN v.trend = 'down' AND v.horizon = 5 THEN 0.990
                WHEN v.trend = 'mixed' AND v.horizon IN (3, 4, 5) THEN 1.010 ELSE 1.0 END) AS DOUBLE) END AS microbusiness_density
FROM v
LEFT JOIN pop po ON po.cfips = v.cfips AND po.year = year(v.origin) - 2
LEFT JOIN pop pt ON pt.cfips = v.cfips AND pt.year = year(v.first_day_of_month) - 2
