-- County and national activity index measures of the same month on every panel row.
WITH county AS (
    SELECT cfips, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS first_day_of_month,
           MAI_composite, engagement, participation, infrastructure
    FROM activity_index_county
), nation AS (
    SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS first_day_of_month,
           MAI_composite, engagement, participation, infrastructure
    FROM activity_index_national
)
SELECT p.cfips, p.first_day_of_month,
       c.MAI_composite AS county_MAI_composite, c.engagement AS county_engagement,
       c.participation AS county_participation, c.infrastructure AS county_infrastructure,
       n.MAI_composite AS national_MAI_composite, n.engagement AS national_engagement,
       n.participation AS national_participation, n.infrastructure AS national_infrastructure
FROM (SELECT DISTINCT * FROM (SELECT * FROM density_history UNION ALL SELECT * FROM density_revealed)) p
LEFT JOIN county c ON c.cfips = p.cfips AND c.first_day_of_month = p.first_day_of_month
LEFT JOIN nation n ON n.first_day_of_month = p.first_day_of_month
