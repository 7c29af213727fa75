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
SELECT a.case_id, make_date(CAST(a.SQLDATE // 10000 AS INTEGER), CAST(a.SQLDATE // 100 % 100 AS INTEGER), CAST(a.SQLDATE % 100 AS INTEGER)) AS date, a.code, r.name, r.quad_class, count(*) AS event_count
FROM (SELECT case_id, SQLDATE, CASE WHEN length(EventRootCode) < 2 THEN lpad(EventRootCode, 2, '0') ELSE EventRootCode END AS code FROM assigned) a
JOIN root_codes r ON r.code = a.code
GROUP BY a.case_id, a.SQLDATE, a.code, r.name, r.quad_class
