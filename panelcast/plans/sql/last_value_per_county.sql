-- Each county's last non-null density and the month it came from.
SELECT cfips,
       max(first_day_of_month) FILTER (WHERE microbusiness_density IS NOT NULL) AS last_month,
       arg_max(microbusiness_density, first_day_of_month) FILTER (WHERE microbusiness_density IS NOT NULL) AS last_value
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
GROUP BY cfips
