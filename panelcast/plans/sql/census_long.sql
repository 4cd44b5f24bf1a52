-- The wide census extract as one row per county and year 2017-2021 with its five measures.
WITH cells AS (
    SELECT * FROM census_wide UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (cfips))))
),
decoded AS (
    SELECT cfips, regexp_extract(col, '^(.*)_([0-9]{4})$', 1) AS measure,
           CAST(regexp_extract(col, '^(.*)_([0-9]{4})$', 2) AS INTEGER) AS yr, v
    FROM cells
),
years AS (SELECT * FROM range(2017, 2022) AS t(yr))
SELECT c.cfips, make_date(y.yr, 1, 1) AS first_day_of_year,
       max(d.v) FILTER (WHERE d.measure = 'pct_bb') AS pct_bb,
       max(d.v) FILTER (WHERE d.measure = 'pct_college') AS pct_college,
       max(d.v) FILTER (WHERE d.measure = 'pct_foreign_born') AS pct_foreign_born,
       max(d.v) FILTER (WHERE d.measure = 'pct_it_workers') AS pct_it_workers,
       max(d.v) FILTER (WHERE d.measure = 'median_hh_inc') AS median_hh_inc
FROM census_wide c CROSS JOIN years y
LEFT JOIN decoded d ON d.cfips = c.cfips AND d.yr = y.yr
GROUP BY c.cfips, y.yr
