WITH assigned AS (
    -- each event row once per study case whose period and countries it matches
    SELECT c.case_id, c.onset, c.lead_days, e.*
    FROM news_events e
    JOIN study_cases c
      ON e.SQLDATE BETWEEN c.start_day AND c.end_day
     AND (list_contains(c.countries, e.Actor1CountryCode)
          OR list_contains(c.countries, e.Actor2CountryCode)
          OR list_contains(c.countries, e.ActionGeo_CountryCode))
)
SELECT case_id, bucket, count(*) AS records
FROM (
    SELECT case_id,
           CASE WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7' WHEN d <= 45 THEN '8-45'
                WHEN d <= 365 THEN '46-365' ELSE '>365' END AS bucket
    FROM (SELECT case_id, CAST(DATEADDED AS DATE) - make_date(CAST(SQLDATE // 10000 AS INTEGER), CAST(SQLDATE // 100 % 100 AS INTEGER), CAST(SQLDATE % 100 AS INTEGER)) AS d FROM assigned) x
) t
GROUP BY case_id, bucket
