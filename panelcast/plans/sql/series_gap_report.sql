-- Counties whose months between first and last observation are not all present.
SELECT * FROM (
    SELECT cfips, min(first_day_of_month) AS first_month, max(first_day_of_month) AS last_month,
           CAST(count(DISTINCT first_day_of_month) AS INTEGER) AS months_present,
           CAST(date_diff('month', min(first_day_of_month), max(first_day_of_month)) + 1
                - count(DISTINCT first_day_of_month) AS INTEGER) AS months_missing
    FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
    GROUP BY cfips
) WHERE months_missing > 0
