-- Each panel row's adults from the extract two years earlier.
WITH pop AS (
    SELECT DISTINCT CAST(regexp_extract(GEO_ID, 'US([0-9]+)$', 1) AS BIGINT) AS cfips, vintage_year,
           CAST(S0101_C01_026E AS BIGINT) AS adults
    FROM population_vintages
    WHERE regexp_matches(S0101_C01_026E, '^[0-9]+$') AND regexp_matches(GEO_ID, 'US[0-9]+$')
)
SELECT p.cfips, p.first_day_of_month, pop.adults
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)) p
LEFT JOIN pop ON pop.cfips = p.cfips AND pop.vintage_year = year(p.first_day_of_month) - 2
