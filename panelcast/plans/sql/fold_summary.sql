-- First month, last month and rows per fold and role.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
spec AS (
    SELECT fold, DATE '2019-08-01' AS train_start, origin,
           CAST(origin + INTERVAL 3 MONTH AS DATE) AS val_start,
           CAST(origin + INTERVAL 5 MONTH AS DATE) AS val_end
    FROM (VALUES (1, DATE '2021-12-01'), (2, DATE '2022-01-01'), (3, DATE '2022-02-01'), (4, DATE '2022-03-01'), (5, DATE '2022-04-01'), (6, DATE '2022-05-01'), (7, DATE '2022-06-01'), (8, DATE '2022-07-01'), (9, DATE '2019-12-01'), (10, DATE '2020-12-01'), (11, DATE '2021-12-01')) AS f(fold, origin)
),
split AS (
    SELECT s.fold, s.origin, p.row_id, p.cfips, p.first_day_of_month, p.microbusiness_density,
           CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 'validation' ELSE 'train' END AS role,
           CAST(date_diff('month', s.origin, p.first_day_of_month) AS INTEGER) AS horizon
    FROM spec s JOIN panel p
      ON p.first_day_of_month BETWEEN s.train_start AND s.origin
      OR p.first_day_of_month BETWEEN s.val_start AND s.val_end
)
SELECT fold, role, min(first_day_of_month) AS first_month, max(first_day_of_month) AS last_month, count(*) AS rows FROM split GROUP BY fold, role
