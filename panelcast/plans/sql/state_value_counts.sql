-- Panel rows per non-null state, largest first.
SELECT state, count(*) AS rows
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed))
WHERE state IS NOT NULL
GROUP BY state
ORDER BY rows DESC, state
