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
SELECT case_id, GLOBALEVENTID, SQLDATE, EventRootCode, QuadClass FROM assigned
