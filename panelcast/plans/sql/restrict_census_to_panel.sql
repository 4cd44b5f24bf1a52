-- Census rows of counties occurring in the panel, each once.
SELECT * FROM census_wide
WHERE cfips IN (SELECT cfips FROM density_history UNION SELECT cfips FROM density_revealed)
