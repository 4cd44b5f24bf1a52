-- Rows to predict labelled with each county's first non-null name and state from its history;
-- a history county without future rows keeps one row with null id and month.
WITH labels AS (
    SELECT cfips,
           arg_min(county, first_day_of_month) FILTER (WHERE county IS NOT NULL) AS county,
           arg_min(state, first_day_of_month) FILTER (WHERE state IS NOT NULL) AS state
    FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)
    GROUP BY cfips
)
SELECT f.row_id, l.cfips, f.first_day_of_month, l.county, l.state
FROM labels l LEFT JOIN forecast_frame f ON f.cfips = l.cfips
