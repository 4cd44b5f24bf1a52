-- Per state and month 2019-08..2022-12: the state's own commerce measures and statistics of its cities' measures.
WITH months AS (
    SELECT CAST(d AS DATE) AS m FROM range(DATE '2019-08-01', DATE '2023-01-01', INTERVAL 1 MONTH) AS t(d)
),
state_cells AS (
    SELECT * FROM (SELECT state_abbrev, COLUMNS('^(orders_rank|merchants_rank|gmv_rank|avg_traffic)_[A-Za-z]{3,}[0-9]{2}$')::DOUBLE FROM state_commerce_wide)
    UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (state_abbrev))))
),
city_cells AS (
    SELECT * FROM (SELECT city_id, state_abbrev, COLUMNS('^(orders_rank|merchants_rank|gmv_rank|avg_traffic)_[A-Za-z]{3,}[0-9]{2}$')::DOUBLE FROM city_commerce_wide WHERE state_abbrev IS NOT NULL)
    UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (city_id, state_abbrev))))
),
state_long AS (
    SELECT state_abbrev, regexp_extract(col, '^(.*)_[A-Za-z]+[0-9]{2}$', 1) AS family,
           make_date(2000 + CAST(regexp_extract(col, '([0-9]{2})$', 1) AS INTEGER),
                     list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                   lower(substr(regexp_extract(col, '_([A-Za-z]+)[0-9]{2}$', 1), 1, 3))), 1) AS m,
           v
    FROM state_cells
),
city_long AS (
    SELECT state_abbrev, regexp_extract(col, '^(.*)_[A-Za-z]+[0-9]{2}$', 1) AS family,
           make_date(2000 + CAST(regexp_extract(col, '([0-9]{2})$', 1) AS INTEGER),
                     list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                   lower(substr(regexp_extract(col, '_([A-Za-z]+)[0-9]{2}$', 1), 1, 3))), 1) AS m,
           v
    FROM city_cells
),
own AS (
    SELECT s.state_abbrev, any_value(s.fips) AS fips, months.m, any_value(s.total_pop_20) AS state_total_pop_20,
           max(l.v) FILTER (WHERE l.family = 'orders_rank') AS state_orders_rank,
           max(l.v) FILTER (WHERE l.family = 'merchants_rank') AS state_merchants_rank,
           max(l.v) FILTER (WHERE l.family = 'gmv_rank') AS state_gmv_rank,
           max(l.v) FILTER (WHERE l.family = 'avg_traffic') AS state_avg_traffic
    FROM state_commerce_wide s CROSS JOIN months
    LEFT JOIN state_long l ON l.state_abbrev = s.state_abbrev AND l.m = months.m
    GROUP BY s.state_abbrev, months.m
),
city_stats AS (
    SELECT c.state_abbrev, months.m,
           avg(v) FILTER (WHERE family = 'orders_rank') AS orders_rank_mean,
           stddev_samp(v) FILTER (WHERE family = 'orders_rank') AS orders_rank_std,
           min(v) FILTER (WHERE family = 'orders_rank') AS orders_rank_min,
           max(v) FILTER (WHERE family = 'orders_rank') AS orders_rank_max,
           coalesce(sum(v) FILTER (WHERE family = 'orders_rank'), 0.0) AS orders_rank_sum,
           avg(v) FILTER (WHERE family = 'merchants_rank') AS merchants_rank_mean,
           stddev_samp(v) FILTER (WHERE family = 'merchants_rank') AS merchants_rank_std,
           min(v) FILTER (WHERE family = 'merchants_rank') AS merchants_rank_min,
           max(v) FILTER (WHERE family = 'merchants_rank') AS merchants_rank_max,
           coalesce(sum(v) FILTER (WHERE family = 'merchants_rank'), 0.0) AS merchants_rank_sum,
           avg(v) FILTER (WHERE family = 'gmv_rank') AS gmv_rank_mean,
           stddev_samp(v) FILTER (WHERE family = 'gmv_rank') AS gmv_rank_std,
           min(v) FILTER (WHERE family = 'gmv_rank') AS gmv_rank_min,
           max(v) FILTER (WHERE family = 'gmv_rank') AS gmv_rank_max,
           coalesce(sum(v) FILTER (WHERE family = 'gmv_rank'), 0.0) AS gmv_rank_sum,
           avg(v) FILTER (WHERE family = 'avg_traffic') AS avg_traffic_mean,
           stddev_samp(v) FILTER (WHERE family = 'avg_traffic') AS avg_traffic_std,
           min(v) FILTER (WHERE family = 'avg_traffic') AS avg_traffic_min,
           max(v) FILTER (WHERE family = 'avg_traffic') AS avg_traffic_max,
           coalesce(sum(v) FILTER (WHERE family = 'avg_traffic'), 0.0) AS avg_traffic_sum
    FROM (SELECT DISTINCT state_abbrev FROM city_commerce_wide WHERE state_abbrev IS NOT NULL) c
    CROSS JOIN months
    LEFT JOIN city_long l ON l.state_abbrev = c.state_abbrev AND l.m = months.m
    GROUP BY c.state_abbrev, months.m
)
SELECT o.fips, o.m AS first_day_of_month, o.state_total_pop_20,
       o.state_orders_rank, o.state_merchants_rank, o.state_gmv_rank, o.state_avg_traffic,
       c.orders_rank_mean AS state_orders_rank_mean, c.orders_rank_std AS state_orders_rank_std,
       c.orders_rank_min AS state_orders_rank_min, c.orders_rank_max AS state_orders_rank_max,
       c.orders_rank_sum AS state_orders_rank_sum,
       c.merchants_rank_mean AS state_merchants_rank_mean, c.merchants_rank_std AS state_merchants_rank_std,
       c.merchants_rank_min AS state_merchants_rank_min, c.merchants_rank_max AS state_merchants_rank_max,
       c.merchants_rank_sum AS state_merchants_rank_sum,
       c.gmv_rank_mean AS state_gmv_rank_mean, c.gmv_rank_std AS state_gmv_rank_std,
       c.gmv_rank_min AS state_gmv_rank_min, c.gmv_rank_max AS state_gmv_rank_max,
       c.gmv_rank_sum AS state_gmv_rank_sum,
       c.avg_traffic_mean AS state_avg_traffic_mean, c.avg_traffic_std AS state_avg_traffic_std,
       c.avg_traffic_min AS state_avg_traffic_min, c.avg_traffic_max AS state_avg_traffic_max,
       c.avg_traffic_sum AS state_avg_traffic_sum
FROM own o JOIN city_stats c ON c.state_abbrev = o.state_abbrev AND c.m = o.m
