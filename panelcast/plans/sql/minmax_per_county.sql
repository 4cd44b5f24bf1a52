-- Density scaled to 0-1 by each county's own minimum and maximum; a constant county gives 0.
SELECT cfips, first_day_of_month,
       CASE WHEN microbusiness_density IS NULL THEN NULL
            WHEN hi = lo THEN 0.0
            ELSE (microbusiness_density - lo) / (hi - lo) END AS scaled
FROM (
    SELECT *, min(microbusiness_density) OVER (PARTITION BY cfips) AS lo,
              max(microbusiness_density) OVER (PARTITION BY cfips) AS hi
    FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
)
