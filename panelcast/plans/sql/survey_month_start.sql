-- Responses per (year, month text) with the month start decoded from the text.
SELECT year, month,
       CASE WHEN m IS NOT NULL AND year IS NOT NULL THEN make_date(year, m, 1) END AS first_day_of_month,
       responses
FROM (
    SELECT year, month, count(*) AS responses,
           CASE
               WHEN regexp_matches(lower(trim(month)), '^[0-9]{1,2}$')
                    AND CAST(lower(trim(month)) AS INTEGER) BETWEEN 1 AND 12 THEN CAST(lower(trim(month)) AS INTEGER)
               WHEN list_position(['january','february','march','april','may','june','july','august',
                                   'september','october','november','december'], lower(trim(month))) > 0
                    THEN list_position(['january','february','march','april','may','june','july','august',
                                        'september','october','november','december'], lower(trim(month)))
               WHEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                  lower(trim(month))) > 0
                    THEN list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                       lower(trim(month)))
           END AS m
    FROM survey_responses
    GROUP BY year, month
)
