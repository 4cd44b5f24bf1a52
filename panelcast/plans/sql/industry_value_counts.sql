-- How often each top-three-industries text occurs over all city months, most frequent first.
SELECT value, count(*) AS count
FROM (UNPIVOT (SELECT city_id, COLUMNS('^top3industries_')::VARCHAR FROM city_commerce_wide)
      ON COLUMNS('^top3industries_') INTO NAME col VALUE value)
WHERE value IS NOT NULL
GROUP BY value
ORDER BY count DESC, value
