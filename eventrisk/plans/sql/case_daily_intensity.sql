WITH assigned AS (
    -- each event row once per study case whose period and countries it matches
    SELECT c.case_id, e.*
    FROM news_events e
    JOIN study_cases c
      ON e.SQLDATE BETWEEN c.start_day AND c.end_day
     AND (list_contains(c.countries, e.Actor1CountryCode)
          OR list_contains(c.countries, e.Actor2CountryCode)
          OR list_contains(c.countries, e.ActionGeo_CountryCode))
)
SELECT case_id,
       make_date(CAST(SQLDATE // 10000 AS INTEGER), CAST(SQLDATE // 100 % 100 AS INTEGER), CAST(SQLDATE % 100 AS INTEGER)) AS date,
       count(*) AS events,
       avg(GoldsteinScale) AS mean_goldstein,
       avg(AvgTone) AS mean_tone,
       CAST(sum(NumMentions) AS BIGINT) AS mentions,
       count_if(QuadClass IN (3, 4)) / count(*) AS conflict_share,
       count_if(QuadClass = 4) / count(*) AS material_conflict_share
FROM assigned
GROUP BY case_id, SQLDATE
