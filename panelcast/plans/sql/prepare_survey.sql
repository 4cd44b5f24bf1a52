-- Monthly survey aggregates: respondents, and the mean and sum of each indicator (an unanswered one sums to 0).
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(month), '[0-9]{1,2}') AND CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12
                THEN make_date(year, CAST(trim(month) AS INTEGER), 1)
                WHEN lower(trim(month)) IN ('january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
                                            'september', 'october', 'november', 'december',
                                            'jan', 'feb', 'mar', 'apr', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
                THEN make_date(year, list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                                                   substr(lower(trim(month)), 1, 3)), 1)
           END AS first_day_of_month
    FROM survey_responses
)
SELECT first_day_of_month, count(*) AS respondents,
       avg(woman_owned) AS woman_owned_mean, coalesce(sum(woman_owned), 0.0) AS woman_owned_sum,
       avg(black_owned) AS black_owned_mean, coalesce(sum(black_owned), 0.0) AS black_owned_sum,
       avg(latino_owned) AS latino_owned_mean, coalesce(sum(latino_owned), 0.0) AS latino_owned_sum,
       avg(foreign_born_owned) AS foreign_born_owned_mean, coalesce(sum(foreign_born_owned), 0.0) AS foreign_born_owned_sum,
       avg(veteran_owned) AS veteran_owned_mean, coalesce(sum(veteran_owned), 0.0) AS veteran_owned_sum,
       avg(disability_owned) AS disability_owned_mean, coalesce(sum(disability_owned), 0.0) AS disability_owned_sum,
       avg(lgbtq_owned) AS lgbtq_owned_mean, coalesce(sum(lgbtq_owned), 0.0) AS lgbtq_owned_sum,
       avg(registry_llc) AS registry_llc_mean, coalesce(sum(registry_llc), 0.0) AS registry_llc_sum,
       avg(registry_soleprop) AS registry_soleprop_mean, coalesce(sum(registry_soleprop), 0.0) AS registry_soleprop_sum,
       avg(registry_corporation) AS registry_corporation_mean, coalesce(sum(registry_corporation), 0.0) AS registry_corporation_sum,
       avg(registry_nonprofit) AS registry_nonprofit_mean, coalesce(sum(registry_nonprofit), 0.0) AS registry_nonprofit_sum,
       avg(registry_dbaname) AS registry_dbaname_mean, coalesce(sum(registry_dbaname), 0.0) AS registry_dbaname_sum,
       avg(registry_ein) AS registry_ein_mean, coalesce(sum(registry_ein), 0.0) AS registry_ein_sum,
       avg(registry_inprocess) AS registry_inprocess_mean, coalesce(sum(registry_inprocess), 0.0) AS registry_inprocess_sum,
       avg(registry_willnotregister) AS registry_willnotregister_mean, coalesce(sum(registry_willnotregister), 0.0) AS registry_willnotregister_sum,
       avg(registry_none) AS registry_none_mean, coalesce(sum(registry_none), 0.0) AS registry_none_sum,
       avg(registry_notsure) AS registry_notsure_mean, coalesce(sum(registry_notsure), 0.0) AS registry_notsure_sum,
       avg(conduct_biz_website) AS conduct_biz_website_mean, coalesce(sum(conduct_biz_website), 0.0) AS conduct_biz_website_sum,
       avg(conduct_biz_social) AS conduct_biz_social_mean, coalesce(sum(conduct_biz_social), 0.0) AS conduct_biz_social_sum,
       avg(conduct_biz_physical) AS conduct_biz_physical_mean, coalesce(sum(conduct_biz_physical), 0.0) AS conduct_biz_physical_sum,
       avg(conduct_biz_dontknow) AS conduct_biz_dontknow_mean, coalesce(sum(conduct_biz_dontknow), 0.0) AS conduct_biz_dontknow_sum,
       avg(conduct_biz_prefnoanswer) AS conduct_biz_prefnoanswer_mean, coalesce(sum(conduct_biz_prefnoanswer), 0.0) AS conduct_biz_prefnoanswer_sum,
       avg(site_purp_credibility) AS site_purp_credibility_mean, coalesce(sum(site_purp_credibility), 0.0) AS site_purp_credibility_sum,
       avg(site_purp_save_resources) AS site_purp_save_resources_mean, coalesce(sum(site_purp_save_resources), 0.0) AS site_purp_save_resources_sum,
       avg(site_purp_comms) AS site_purp_comms_mean, coalesce(sum(site_purp_comms), 0.0) AS site_purp_comms_sum,
       avg(site_purp_competition) AS site_purp_competition_mean, coalesce(sum(site_purp_competition), 0.0) AS site_purp_competition_sum,
       avg(site_purp_mktplaces_cost) AS site_purp_mktplaces_cost_mean, coalesce(sum(site_purp_mktplaces_cost), 0.0) AS site_purp_mktplaces_cost_sum,
       avg(site_purp_mktplaces_constraints) AS site_purp_mktplaces_constraints_mean, coalesce(sum(site_purp_mktplaces_constraints), 0.0) AS site_purp_mktplaces_constraints_sum,
       avg(site_purp_other) AS site_purp_other_mean, coalesce(sum(site_purp_other), 0.0) AS site_purp_other_sum,
       avg(site_purp_notsure) AS site_purp_notsure_mean, coalesce(sum(site_purp_notsure), 0.0) AS site_purp_notsure_sum,
       avg(site_purp_custexperience) AS site_purp_custexperience_mean, coalesce(sum(site_purp_custexperience), 0.0) AS site_purp_custexperience_sum,
       avg(prev_sales_amazon) AS prev_sales_amazon_mean, coalesce(sum(prev_sales_amazon), 0.0) AS prev_sales_amazon_sum,
       avg(prev_sales_ebay) AS prev_sales_ebay_mean, coalesce(sum(prev_sales_ebay), 0.0) AS prev_sales_ebay_sum,
       avg(prev_sales_etsy) AS prev_sales_etsy_mean, coalesce(sum(prev_sales_etsy), 0.0) AS prev_sales_etsy_sum,
       avg(prev_sales_fb) AS prev_sales_fb_mean, coalesce(sum(prev_sales_fb), 0.0) AS prev_sales_fb_sum,
       avg(prev_sales_google) AS prev_sales_google_mean, coalesce(sum(prev_sales_google), 0.0) AS prev_sales_google_sum,
       avg(prev_sales_insta) AS prev_sales_insta_mean, coalesce(sum(prev_sales_insta), 0.0) AS prev_sales_insta_sum,
       avg(prev_sales_pinterest) AS prev_sales_pinterest_mean, coalesce(sum(prev_sales_pinterest), 0.0) AS prev_sales_pinterest_sum,
       avg(prev_sales_shopify) AS prev_sales_shopify_mean, coalesce(sum(prev_sales_shopify), 0.0) AS prev_sales_shopify_sum,
       avg(prev_sales_twitter) AS prev_sales_twitter_mean, coalesce(sum(prev_sales_twitter), 0.0) AS prev_sales_twitter_sum,
       avg(prev_sales_other) AS prev_sales_other_mean, coalesce(sum(prev_sales_other), 0.0) AS prev_sales_other_sum,
       avg(prev_sales_none) AS prev_sales_none_mean, coalesce(sum(prev_sales_none), 0.0) AS prev_sales_none_sum
FROM dated
WHERE first_day_of_month IS NOT NULL
GROUP BY first_day_of_month
