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
matrix AS (
    -- daily share of each root code; NULL and invalid codes count in the total
    SELECT case_id, onset, lead_days, make_date(CAST(SQLDATE // 10000 AS INTEGER), CAST(SQLDATE // 100 % 100 AS INTEGER), CAST(SQLDATE % 100 AS INTEGER)) AS date,
           sum(CASE WHEN code = '01' THEN 1 ELSE 0 END) / count(*) AS "01",
           sum(CASE WHEN code = '02' THEN 1 ELSE 0 END) / count(*) AS "02",
           sum(CASE WHEN code = '03' THEN 1 ELSE 0 END) / count(*) AS "03",
           sum(CASE WHEN code = '04' THEN 1 ELSE 0 END) / count(*) AS "04",
           sum(CASE WHEN code = '05' THEN 1 ELSE 0 END) / count(*) AS "05",
           sum(CASE WHEN code = '06' THEN 1 ELSE 0 END) / count(*) AS "06",
           sum(CASE WHEN code = '07' THEN 1 ELSE 0 END) / count(*) AS "07",
           sum(CASE WHEN code = '08' THEN 1 ELSE 0 END) / count(*) AS "08",
           sum(CASE WHEN code = '09' THEN 1 ELSE 0 END) / count(*) AS "09",
           sum(CASE WHEN code = '10' THEN 1 ELSE 0 END) / count(*) AS "10",
           sum(CASE WHEN code = '11' THEN 1 ELSE 0 END) / count(*) AS "11",
           sum(CASE WHEN code = '12' THEN 1 ELSE 0 END) / count(*) AS "12",
           sum(CASE WHEN code = '13' THEN 1 ELSE 0 END) / count(*) AS "13",
           sum(CASE WHEN code = '14' THEN 1 ELSE 0 END) / count(*) AS "14",
           sum(CASE WHEN code = '15' THEN 1 ELSE 0 END) / count(*) AS "15",
           sum(CASE WHEN code = '16' THEN 1 ELSE 0 END) / count(*) AS "16",
           sum(CASE WHEN code = '17' THEN 1 ELSE 0 END) / count(*) AS "17",
           sum(CASE WHEN code = '18' THEN 1 ELSE 0 END) / count(*) AS "18",
           sum(CASE WHEN code = '19' THEN 1 ELSE 0 END) / count(*) AS "19",
           sum(CASE WHEN code = '20' THEN 1 ELSE 0 END) / count(*) AS "20"
    FROM (SELECT *, CASE WHEN length(EventRootCode) < 2 THEN lpad(EventRootCode, 2, '0') ELSE EventRootCode END AS code FROM assigned) t
    GROUP BY case_id, onset, lead_days, SQLDATE
),
labeled AS (
    -- cut at onset and label the lead window
    SELECT case_id, onset, date, "01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12", "13", "14", "15", "16", "17", "18", "19", "20",
           CAST(CASE WHEN date >= onset - lead_days AND date < onset THEN 1 ELSE 0 END AS INTEGER) AS is_anomaly
    FROM matrix
    WHERE onset IS NULL OR date < onset
),
long AS (
    SELECT case_id, onset, is_anomaly, code, share
    FROM (UNPIVOT (SELECT case_id, onset, is_anomaly, "01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12", "13", "14", "15", "16", "17", "18", "19", "20" FROM labeled) ON "01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12", "13", "14", "15", "16", "17", "18", "19", "20" INTO NAME code VALUE share) u
)
SELECT grp AS "group", code, avg(share) AS mean_share, count(*) AS days
FROM (
    SELECT CASE WHEN onset IS NULL THEN 'calm' WHEN is_anomaly = 0 THEN 'early' ELSE 'lead' END AS grp, code, share
    FROM long
) t
GROUP BY grp, code
