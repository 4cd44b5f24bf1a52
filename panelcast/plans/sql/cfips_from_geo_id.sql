-- County key after the last 'US' of every population GEO_ID that ends in digits there.
SELECT DISTINCT GEO_ID, vintage_year, CAST(regexp_extract(GEO_ID, 'US([0-9]+)$', 1) AS BIGINT) AS cfips
FROM population_vintages
WHERE regexp_matches(GEO_ID, 'US[0-9]+$')
