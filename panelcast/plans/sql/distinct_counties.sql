-- Distinct counties and panel rows per state, plus a total row with a null state.
WITH panel AS (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
SELECT state, count(DISTINCT cfips) AS counties, count(*) AS rows FROM panel WHERE state IS NOT NULL GROUP BY state
UNION ALL
SELECT NULL AS state, count(DISTINCT cfips) AS counties, count(*) AS rows FROM panel
