-- Gaussian kernel density of pct_bb_2021 on 200 points spanning three bandwidths past the data.
WITH v AS (SELECT pct_bb_2021 AS v FROM census_wide WHERE pct_bb_2021 IS NOT NULL),
stats AS (
    SELECT count(*) AS n, min(v) AS lo, max(v) AS hi,
           stddev_samp(v) * pow(count(*), -0.2) AS b
    FROM v
),
grid AS (
    SELECT CAST(p AS INTEGER) AS point, lo - 3 * b + p * ((hi + 3 * b) - (lo - 3 * b)) / 199.0 AS x, b
    FROM stats, range(200) AS t(p)
)
SELECT g.point, g.x, avg(exp(-0.5 * ((g.x - v.v) / g.b) * ((g.x - v.v) / g.b)) / (g.b * sqrt(2 * pi()))) AS density
FROM grid g CROSS JOIN v
GROUP BY g.point, g.x
