-- County activity index with parsed month-first dates and measures prefixed county_.
SELECT cfips,
       CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS first_day_of_month,
       MAI_composite AS county_MAI_composite, engagement AS county_engagement,
       participation AS county_participation, infrastructure AS county_infrastructure
FROM activity_index_county
