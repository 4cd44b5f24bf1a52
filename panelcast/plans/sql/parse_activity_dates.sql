-- Month-first text dates of the county activity index, as MM/dd/yyyy or M/d/yyyy.
SELECT cfips, date,
       CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS first_day_of_month
FROM activity_index_county
