-- Repeats, nulls, zeros, counties and month range of each actuals table.
SELECT 'density_history' AS "table", count(*) AS rows, count(DISTINCT row_id) AS distinct_row_ids,
       count(*) - count(DISTINCT row_id) AS repeated_rows,
       count(*) FILTER (WHERE microbusiness_density IS NULL) AS null_density,
       count(*) FILTER (WHERE active IS NULL) AS null_active,
       count(*) FILTER (WHERE active = 0) AS zero_active,
       count(DISTINCT cfips) AS counties, min(first_day_of_month) AS first_month, max(first_day_of_month) AS last_month
FROM density_history
UNION ALL
SELECT 'density_revealed', count(*), count(DISTINCT row_id), count(*) - count(DISTINCT row_id),
       count(*) FILTER (WHERE microbusiness_density IS NULL), count(*) FILTER (WHERE active IS NULL),
       count(*) FILTER (WHERE active = 0), count(DISTINCT cfips), min(first_day_of_month), max(first_day_of_month)
FROM density_revealed
