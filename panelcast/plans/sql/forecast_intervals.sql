-- Density after 2022-12 as the last value plus percentiles of the county's own past changes over equally many months.
WITH panel AS (
    SELECT DISTINCT cfips, first_day_of_month AS m, microbusiness_density AS y
    FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
    WHERE microbusiness_density IS NOT NULL
),
latest AS (SELECT cfips, max(m) AS o, max_by(y, m) AS v FROM panel GROUP BY cfips),
ahead AS (
    SELECT f.row_id, f.cfips, l.v, CAST(date_diff('month', l.o, f.first_day_of_month) AS INT) AS h
    FROM forecast_frame f LEFT JOIN latest l USING (cfips) WHERE f.first_day_of_month > DATE '2022-12-01'
),
moved AS (
    SELECT a.row_id, a.v, b.y - p.y AS change
    FROM ahead a LEFT JOIN panel p ON p.cfips = a.cfips
    LEFT JOIN panel b ON b.cfips = p.cfips AND b.m = p.m + to_months(a.h)
)
SELECT row_id, count(change) AS changes,
       CASE WHEN count(change) > 0 THEN greatest(0, any_value(v) + quantile_cont(change, 0.1)) END AS lower,
       CASE WHEN count(change) > 0 THEN greatest(0, any_value(v) + quantile_cont(change, 0.5)) END AS microbusiness_density,
       CASE WHEN count(change) > 0 THEN greatest(0, any_value(v) + quantile_cont(change, 0.9)) END AS upper
FROM moved GROUP BY row_id
