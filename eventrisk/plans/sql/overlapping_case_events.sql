SELECT a.case_id AS case_a, b.case_id AS case_b, count(*) AS records
FROM news_events e
JOIN study_cases a
  ON e.SQLDATE BETWEEN a.start_day AND a.end_day
 AND (list_contains(a.countries, e.Actor1CountryCode) OR list_contains(a.countries, e.Actor2CountryCode)
      OR list_contains(a.countries, e.ActionGeo_CountryCode))
JOIN study_cases b
  ON a.case_id < b.case_id
 AND e.SQLDATE BETWEEN b.start_day AND b.end_day
 AND (list_contains(b.countries, e.Actor1CountryCode) OR list_contains(b.countries, e.Actor2CountryCode)
      OR list_contains(b.countries, e.ActionGeo_CountryCode))
GROUP BY a.case_id, b.case_id
