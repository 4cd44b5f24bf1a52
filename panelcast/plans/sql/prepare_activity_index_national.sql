-- National activity index with parsed dates and measures prefixed national_.
SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS first_day_of_month,
       MAI_composite AS national_MAI_composite, engagement AS national_engagement,
       participation AS national_participation, infrastructure AS national_infrastructure
FROM activity_index_national
