-- Delivered history followed by revealed actuals, every repeat kept.
SELECT * FROM density_history
UNION ALL
SELECT * FROM density_revealed
