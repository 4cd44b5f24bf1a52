-- Every md_<mon><yy> cell of the wide county density delivery as (cfips, month, value), nulls kept.
WITH cells AS (
    SELECT * FROM (SELECT cfips, COLUMNS('^md_[A-Za-z]{3,}[0-9]{2}$') FROM county_density_wide)
    UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS(* EXCLUDE (cfips))))
)
SELECT cfips,
       make_date(2000 + CAST(regexp_extract(col, '([0-9]{2})$', 1) AS INTEGER),
                 list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                               lower(substr(regexp_extract(col, '_([A-Za-z]+)[0-9]{2}$', 1), 1, 3))), 1) AS first_day_of_month,
       CAST(value AS DOUBLE) AS value
FROM cells
