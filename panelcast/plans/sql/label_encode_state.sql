-- Zero-based code of each distinct non-null state in code-point order.
SELECT state, CAST(row_number() OVER (ORDER BY state COLLATE "binary") - 1 AS INTEGER) AS state_code
FROM (SELECT DISTINCT state FROM (SELECT state FROM density_history UNION ALL SELECT state FROM density_revealed)
      WHERE state IS NOT NULL)
