WITH assigned AS (
    -- each event row once per study case whose period and countries it matches
    SELECT c.case_id, c.onset, c.lead_days, e.*
    FROM news_events e
    JOIN study_cases c
      ON e.SQLDATE BETWEEN c.start_day AND c.end_day
     AND (list_contains(c.countries, e.Actor1CountryCode)
          OR list_contains(c.countries, e.Actor2CountryCode)
          OR list_contains(c.countries, e.ActionGeo_CountryCode))
),
quad AS (
    SELECT case_id, onset, make_date(CAST(SQLDATE // 10000 AS INTEGER), CAST(SQLDATE // 100 % 100 AS INTEGER), CAST(SQLDATE % 100 AS INTEGER)) AS date,
           count_if(QuadClass = 1) / count(*) AS q1,
           count_if(QuadClass = 2) / count(*) AS q2,
           count_if(QuadClass = 3) / count(*) AS q3,
           count_if(QuadClass = 4) / count(*) AS q4
    FROM assigned
    GROUP BY case_id, onset, SQLDATE
),
long AS (
    SELECT case_id, onset, date, substr(code, 2) AS code, share
    FROM (UNPIVOT quad ON q1, q2, q3, q4 INTO NAME code VALUE share) u
),
seen AS (
    SELECT case_id, code FROM long GROUP BY case_id, code HAVING max(share) > 0
)
SELECT l.case_id, l.date, l.code, l.share, l.onset
FROM long l JOIN seen s ON s.case_id = l.case_id AND s.code = l.code
