-- The panel plus each forecast county's six latest future rows with null measures.
SELECT row_id, cfips, first_day_of_month, microbusiness_density, active
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
UNION ALL
SELECT row_id, cfips, first_day_of_month, CAST(NULL AS DOUBLE), CAST(NULL AS BIGINT)
FROM (SELECT *, row_number() OVER (PARTITION BY cfips ORDER BY first_day_of_month DESC) AS rn FROM forecast_frame)
WHERE rn <= 6
