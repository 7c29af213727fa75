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
code_shares AS (
    -- daily share of every normalized code value, invalid values and NULL included
    SELECT case_id, SQLDATE, code, count(*) / sum(count(*)) OVER (PARTITION BY case_id, SQLDATE) AS share
    FROM (SELECT case_id, SQLDATE, CASE WHEN length(EventRootCode) < 2 THEN lpad(EventRootCode, 2, '0') ELSE EventRootCode END AS code FROM assigned) t
    GROUP BY case_id, SQLDATE, code
),
totals AS (
    SELECT case_id, code, sum(share) AS total FROM code_shares GROUP BY case_id, code
),
ranked AS (
    SELECT case_id, code, total,
           row_number() OVER (PARTITION BY case_id ORDER BY round(total, 12) DESC, code ASC NULLS LAST) AS rank
    FROM totals
)
SELECT case_id, code, total FROM totals
