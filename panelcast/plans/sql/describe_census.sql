-- Count, mean, exact median, sample std, min and max of every census measure-year column over counties.
WITH cells AS (
    SELECT * FROM census_wide UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(* EXCLUDE (cfips))))
)
SELECT feature, count(v) AS count, avg(v) AS mean, median(v) AS median, stddev_samp(v) AS std,
       min(v) AS min, max(v) AS max
FROM cells GROUP BY feature
