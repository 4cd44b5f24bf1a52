-- Fold matrix: 1 on validation months, 0 on training months, null otherwise, per fold.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)),
spec AS (
    SELECT fold, DATE '2019-08-01' AS train_start, origin,
           CAST(origin + INTERVAL 3 MONTH AS DATE) AS val_start,
           CAST(origin + INTERVAL 5 MONTH AS DATE) AS val_end
    FROM (VALUES (1, DATE '2021-12-01'), (2, DATE '2022-01-01'), (3, DATE '2022-02-01'), (4, DATE '2022-03-01'), (5, DATE '2022-04-01'), (6, DATE '2022-05-01'), (7, DATE '2022-06-01'), (8, DATE '2022-07-01'), (9, DATE '2019-12-01'), (10, DATE '2020-12-01'), (11, DATE '2021-12-01')) AS f(fold, origin)
)
SELECT p.row_id,
       CAST(max(CASE WHEN s.fold = 1 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold1,
       CAST(max(CASE WHEN s.fold = 2 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold2,
       CAST(max(CASE WHEN s.fold = 3 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold3,
       CAST(max(CASE WHEN s.fold = 4 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold4,
       CAST(max(CASE WHEN s.fold = 5 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold5,
       CAST(max(CASE WHEN s.fold = 6 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold6,
       CAST(max(CASE WHEN s.fold = 7 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold7,
       CAST(max(CASE WHEN s.fold = 8 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold8,
       CAST(max(CASE WHEN s.fold = 9 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold9,
       CAST(max(CASE WHEN s.fold = 10 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold10,
       CAST(max(CASE WHEN s.fold = 11 THEN CASE WHEN p.first_day_of_month BETWEEN s.val_start AND s.val_end THEN 1 WHEN p.first_day_of_month BETWEEN s.train_start AND s.origin THEN 0 END END) AS INTEGER) AS fold11
FROM panel p CROSS JOIN spec s GROUP BY p.row_id
