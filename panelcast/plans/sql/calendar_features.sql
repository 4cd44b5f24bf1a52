-- Calendar month and year of every panel row.
SELECT DISTINCT row_id,
       CAST(month(first_day_of_month) AS INTEGER) AS month,
       CAST(year(first_day_of_month) AS INTEGER) AS year
FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
