-- Each null density filled with the county's next later non-null density.
SELECT cfips, first_day_of_month,
       first(microbusiness_density IGNORE NULLS) OVER (
           PARTITION BY cfips ORDER BY first_day_of_month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
       ) AS microbusiness_density
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
