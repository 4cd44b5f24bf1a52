-- Panel counties of the wide commerce ranks on the 2019-08..2022-12 calendar, with their 2020 population.
WITH keep AS (
    SELECT * FROM county_commerce_wide
    WHERE cfips IN (SELECT cfips FROM density_history UNION SELECT cfips FROM density_revealed)
),
cells AS (
    SELECT * FROM (SELECT cfips, COLUMNS('^(orders_rank|merchants_rank|gmv_rank)_[A-Za-z]{3,}[0-9]{2}$')::DOUBLE FROM keep)
    UNPIVOT INCLUDE NULLS (v FOR col IN (COLUMNS(* EXCLUDE (cfips))))
),
decoded AS (
    SELECT cfips, regexp_extract(col, '^(.*)_[A-Za-z]+[0-9]{2}$', 1) AS family,
           make_date(2000 + CAST(regexp_extract(col, '([0-9]{2})$', 1) AS INTEGER),
                     list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                   lower(substr(regexp_extract(col, '_([A-Za-z]+)[0-9]{2}$', 1), 1, 3))), 1) AS m,
           v
    FROM cells
),
months AS (
    SELECT CAST(d AS DATE) AS m FROM range(DATE '2019-08-01', DATE '2023-01-01', INTERVAL 1 MONTH) AS t(d)
)
SELECT k.cfips, months.m AS first_day_of_month,
       max(d.v) FILTER (WHERE d.family = 'orders_rank') AS county_orders_rank,
       max(d.v) FILTER (WHERE d.family = 'merchants_rank') AS county_merchants_rank,
       max(d.v) FILTER (WHERE d.family = 'gmv_rank') AS county_gmv_rank,
       any_value(k.total_pop_20) AS county_total_pop_20
FROM keep k CROSS JOIN months
LEFT JOIN decoded d ON d.cfips = k.cfips AND d.m = months.m
GROUP BY k.cfips, months.m
