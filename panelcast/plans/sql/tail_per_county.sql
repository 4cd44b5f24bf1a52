-- Each county's six latest panel rows; rank 1 is the latest.
SELECT row_id, cfips, first_day_of_month, microbusiness_density, active, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT *, row_number() OVER (PARTITION BY cfips ORDER BY first_day_of_month DESC) AS rank
    FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
)
WHERE rank <= 6
