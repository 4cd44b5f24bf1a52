-- Row lags 5-10 and 13 of density and active count within each county.
SELECT cfips, first_day_of_month,
       lag(microbusiness_density, 5) OVER w AS microbusiness_density_shift_5,
       lag(microbusiness_density, 6) OVER w AS microbusiness_density_shift_6,
       lag(microbusiness_density, 7) OVER w AS microbusiness_density_shift_7,
       lag(microbusiness_density, 8) OVER w AS microbusiness_density_shift_8,
       lag(microbusiness_density, 9) OVER w AS microbusiness_density_shift_9,
       lag(microbusiness_density, 10) OVER w AS microbusiness_density_shift_10,
       lag(microbusiness_density, 13) OVER w AS microbusiness_density_shift_13,
       CAST(lag(active, 5) OVER w AS DOUBLE) AS active_shift_5,
       CAST(lag(active, 6) OVER w AS DOUBLE) AS active_shift_6,
       CAST(lag(active, 7) OVER w AS DOUBLE) AS active_shift_7,
       CAST(lag(active, 8) OVER w AS DOUBLE) AS active_shift_8,
       CAST(lag(active, 9) OVER w AS DOUBLE) AS active_shift_9,
       CAST(lag(active, 10) OVER w AS DOUBLE) AS active_shift_10,
       CAST(lag(active, 13) OVER w AS DOUBLE) AS active_shift_13
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
WINDOW w AS (PARTITION BY cfips ORDER BY first_day_of_month)
