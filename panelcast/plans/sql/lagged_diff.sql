-- Lag 5 minus lag 6 of density and active count within each county.
SELECT cfips, first_day_of_month,
       lag(microbusiness_density, 5) OVER w - lag(microbusiness_density, 6) OVER w AS microbusiness_density_shift_5_diff_1,
       CAST(lag(active, 5) OVER w AS DOUBLE) - CAST(lag(active, 6) OVER w AS DOUBLE) AS active_shift_5_diff_1
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
WINDOW w AS (PARTITION BY cfips ORDER BY first_day_of_month)
