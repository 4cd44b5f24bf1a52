-- Each county's first non-null name and state by month, chosen separately.
SELECT cfips,
       arg_min(county, first_day_of_month) FILTER (WHERE county IS NOT NULL) AS county,
       arg_min(state, first_day_of_month) FILTER (WHERE state IS NOT NULL) AS state
FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
GROUP BY cfips
