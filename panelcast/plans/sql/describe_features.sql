-- Count, mean, exact median, sample std, min and max of each continuous feature over panel rows:
-- density, active count, month, year, and the census values of the row's county.
WITH panel AS (
    SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
),
rows AS (
    SELECT CAST(p.microbusiness_density AS DOUBLE) AS microbusiness_density,
           CAST(p.active AS DOUBLE) AS active,
           CAST(month(p.first_day_of_month) AS DOUBLE) AS month,
           CAST(year(p.first_day_of_month) AS DOUBLE) AS year,
           COLUMNS(c.* EXCLUDE (cfips))::DOUBLE
    FROM panel p LEFT JOIN census_wide c ON c.cfips = p.cfips
),
cells AS (
    SELECT * FROM rows UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
)
SELECT feature, count(v) AS count, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std,
       min(v) AS min, max(v) AS max
FROM cells GROUP BY feature
