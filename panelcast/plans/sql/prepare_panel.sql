-- One row per distinct row_id of the delivered and revealed actuals (repeats are exact copies).
SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
