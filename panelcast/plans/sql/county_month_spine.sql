-- Every panel county crossed with every month 2019-08..2022-12, flagged where the panel has that row.
WITH both_tables AS (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed),
spine AS (
    SELECT c.cfips, CAST(m.month AS DATE) AS first_day_of_month
    FROM (SELECT DISTINCT cfips FROM both_tables) c,
         generate_series(TIMESTAMP '2019-08-01', TIMESTAMP '2022-12-01', INTERVAL 1 MONTH) AS m(month)
)
SELECT s.cfips, s.first_day_of_month,
       EXISTS (SELECT 1 FROM both_tables b WHERE b.cfips = s.cfips AND b.first_day_of_month = s.first_day_of_month) AS present
FROM spine s
