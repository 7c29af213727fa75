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
SELECT c.case_id, CAST(g.d AS DATE) AS date
FROM study_cases c,
     generate_series(CAST(make_date(CAST(c.start_day // 10000 AS INTEGER), CAST(c.start_day // 100 % 100 AS INTEGER), CAST(c.start_day % 100 AS INTEGER)) AS TIMESTAMP),
                     CAST(CASE WHEN c.onset IS NOT NULL AND c.onset - 1 < make_date(CAST(c.end_day // 10000 AS INTEGER), CAST(c.end_day // 100 % 100 AS INTEGER), CAST(c.end_day % 100 AS INTEGER)) THEN c.onset - 1 ELSE make_date(CAST(c.end_day // 10000 AS INTEGER), CAST(c.end_day // 100 % 100 AS INTEGER), CAST(c.end_day % 100 AS INTEGER)) END AS TIMESTAMP),
                     INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (
    SELECT 1 FROM assigned a WHERE a.case_id = c.case_id AND make_date(CAST(a.SQLDATE // 10000 AS INTEGER), CAST(a.SQLDATE // 100 % 100 AS INTEGER), CAST(a.SQLDATE % 100 AS INTEGER)) = CAST(g.d AS DATE)
)
