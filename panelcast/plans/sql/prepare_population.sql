-- Adults per panel county and vintage year; label rows dropped by value.
SELECT DISTINCT CAST(S0101_C01_026E AS BIGINT) AS S0101_C01_026E,
       CAST(regexp_extract(GEO_ID, 'US([0-9]+)$', 1) AS BIGINT) AS cfips,
       make_date(vintage_year, 1, 1) AS first_day_of_year
FROM population_vintages
WHERE regexp_matches(S0101_C01_026E, '^[0-9]+$') AND regexp_matches(GEO_ID, 'US[0-9]+$')
  AND CAST(regexp_extract(GEO_ID, 'US([0-9]+)$', 1) AS BIGINT) IN
      (SELECT cfips FROM density_history UNION SELECT cfips FROM density_revealed)
