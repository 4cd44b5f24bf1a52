-- The per-row model feature table: calendar, census of the row's year, commerce ranks of its month,
-- state code, lags 5-10 of density and active count, lag 5 of the commerce columns, two lag
-- differences and the series position.
WITH panel AS (
    SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
),
states AS (
    SELECT state, CAST(row_number() OVER (ORDER BY state COLLATE "C") - 1 AS INTEGER) AS state_code
    FROM (SELECT DISTINCT state FROM panel WHERE state IS NOT NULL)
),
census AS (
    SELECT cfips, regexp_extract(col, '^(.*)_([0-9]{4})$', 1) AS measure,
           CAST(regexp_extract(col, '^(.*)_([0-9]{4})$', 2) AS INTEGER) AS yr, v
    FROM census_wide UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (cfips))))
),
census_year AS (
    SELECT cfips, yr,
           max(v) FILTER (WHERE measure = 'pct_bb') AS pct_bb,
           max(v) FILTER (WHERE measure = 'pct_college') AS pct_college,
           max(v) FILTER (WHERE measure = 'pct_foreign_born') AS pct_foreign_born,
           max(v) FILTER (WHERE measure = 'pct_it_workers') AS pct_it_workers,
           max(v) FILTER (WHERE measure = 'median_hh_inc') AS median_hh_inc
    FROM census WHERE yr BETWEEN 2017 AND 2021 GROUP BY cfips, yr
),
commerce_cells AS (
    SELECT cfips, total_pop_20, regexp_extract(col, '^(.*)_[A-Za-z]+[0-9]{2}$', 1) AS family,
           make_date(2000 + CAST(regexp_extract(col, '([0-9]{2})$', 1) AS INTEGER),
                     list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                   lower(substr(regexp_extract(col, '_([A-Za-z]+)[0-9]{2}$', 1), 1, 3))), 1) AS m,
           v
    FROM (SELECT cfips, total_pop_20, COLUMNS('^(orders_rank|merchants_rank|gmv_rank)_[A-Za-z]{3,}[0-9]{2}$')::DOUBLE
          FROM county_commerce_wide)
    UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (cfips, total_pop_20))))
),
commerce AS (
    SELECT cfips, m,
           max(v) FILTER (WHERE family = 'orders_rank') AS county_orders_rank,
           max(v) FILTER (WHERE family = 'merchants_rank') AS county_merchants_rank,
           max(v) FILTER (WHERE family = 'gmv_rank') AS county_gmv_rank
    FROM commerce_cells
    WHERE m BETWEEN DATE '2019-08-01' AND DATE '2022-12-01'
    GROUP BY cfips, m
),
base AS (
    SELECT p.row_id, p.cfips, p.first_day_of_month, p.microbusiness_density, p.active,
           CAST(month(p.first_day_of_month) AS INTEGER) AS month,
           CAST(year(p.first_day_of_month) AS INTEGER) AS year,
           s.state_code,
           c.pct_bb, c.pct_college, c.pct_foreign_born, c.pct_it_workers, c.median_hh_inc,
           cm.county_orders_rank, cm.county_merchants_rank, cm.county_gmv_rank,
           CASE WHEN p.first_day_of_month BETWEEN DATE '2019-08-01' AND DATE '2022-12-01'
                THEN w.total_pop_20 END AS county_total_pop_20
    FROM panel p
    LEFT JOIN states s ON s.state = p.state
    LEFT JOIN census_year c ON c.cfips = p.cfips AND c.yr = year(p.first_day_of_month)
    LEFT JOIN commerce cm ON cm.cfips = p.cfips AND cm.m = p.first_day_of_month
    LEFT JOIN county_commerce_wide w ON w.cfips = p.cfips
)
SELECT *,
       CAST(lag(microbusiness_density, 5) OVER w AS DOUBLE) AS microbusiness_density_shift_5,
       CAST(lag(microbusiness_density, 6) OVER w AS DOUBLE) AS microbusiness_density_shift_6,
       CAST(lag(microbusiness_density, 7) OVER w AS DOUBLE) AS microbusiness_density_shift_7,
       CAST(lag(microbusiness_density, 8) OVER w AS DOUBLE) AS microbusiness_density_shift_8,
       CAST(lag(microbusiness_density, 9) OVER w AS DOUBLE) AS microbusiness_density_shift_9,
       CAST(lag(microbusiness_density, 10) OVER w AS DOUBLE) AS microbusiness_density_shift_10,
       CAST(lag(active, 5) OVER w AS DOUBLE) AS active_shift_5,
       CAST(lag(active, 6) OVER w AS DOUBLE) AS active_shift_6,
       CAST(lag(active, 7) OVER w AS DOUBLE) AS active_shift_7,
       CAST(lag(active, 8) OVER w AS DOUBLE) AS active_shift_8,
       CAST(lag(active, 9) OVER w AS DOUBLE) AS active_shift_9,
       CAST(lag(active, 10) OVER w AS DOUBLE) AS active_shift_10,
       CAST(lag(county_orders_rank, 5) OVER w AS DOUBLE) AS county_orders_rank_shift_5,
       CAST(lag(county_merchants_rank, 5) OVER w AS DOUBLE) AS county_merchants_rank_shift_5,
       CAST(lag(county_gmv_rank, 5) OVER w AS DOUBLE) AS county_gmv_rank_shift_5,
       CAST(lag(county_total_pop_20, 5) OVER w AS DOUBLE) AS county_total_pop_20_shift_5,
       CAST(lag(microbusiness_density, 5) OVER w - lag(microbusiness_density, 6) OVER w AS DOUBLE)
           AS microbusiness_density_shift_5_diff_1,
       CAST(lag(active, 5) OVER w - lag(active, 6) OVER w AS DOUBLE) AS active_shift_5_diff_1,
       CAST(row_number() OVER w - 1 AS INTEGER) AS series_position
FROM base
WINDOW w AS (PARTITION BY cfips ORDER BY first_day_of_month)
