-- Every forecast-frame row predicted by its county's latest non-null density.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
lv AS (SELECT cfips, arg_max(microbusiness_density, first_day_of_month) AS last_value FROM panel WHERE microbusiness_density IS NOT NULL GROUP BY cfips)
SELECT f.row_id, l.last_value AS microbusiness_density FROM forecast_frame f LEFT JOIN lv l ON l.cfips = f.cfips
