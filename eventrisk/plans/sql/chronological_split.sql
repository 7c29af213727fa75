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
features AS (
    SELECT case_id, date,
           CASE WHEN count("01") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("01") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "01_mean_30d",
           CASE WHEN count("01") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("01") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "01_std_30d",
           CASE WHEN count("02") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("02") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "02_mean_30d",
           CASE WHEN count("02") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("02") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "02_std_30d",
           CASE WHEN count("03") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("03") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "03_mean_30d",
           CASE WHEN count("03") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("03") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "03_std_30d",
           CASE WHEN count("04") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("04") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "04_mean_30d",
           CASE WHEN count("04") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("04") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "04_std_30d",
           CASE WHEN count("05") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("05") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "05_mean_30d",
           CASE WHEN count("05") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("05") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "05_std_30d",
           CASE WHEN count("06") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("06") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "06_mean_30d",
           CASE WHEN count("06") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("06") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "06_std_30d",
           CASE WHEN count("07") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("07") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "07_mean_30d",
           CASE WHEN count("07") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("07") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "07_std_30d",
           CASE WHEN count("08") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("08") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "08_mean_30d",
           CASE WHEN count("08") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("08") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "08_std_30d",
           CASE WHEN count("09") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("09") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "09_mean_30d",
           CASE WHEN count("09") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("09") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "09_std_30d",
           CASE WHEN count("10") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("10") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "10_mean_30d",
           CASE WHEN count("10") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("10") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "10_std_30d",
           CASE WHEN count("11") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("11") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "11_mean_30d",
           CASE WHEN count("11") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("11") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "11_std_30d",
           CASE WHEN count("12") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("12") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "12_mean_30d",
           CASE WHEN count("12") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("12") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "12_std_30d",
           CASE WHEN count("13") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("13") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "13_mean_30d",
           CASE WHEN count("13") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("13") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "13_std_30d",
           CASE WHEN count("14") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("14") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "14_mean_30d",
           CASE WHEN count("14") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("14") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "14_std_30d",
           CASE WHEN count("15") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("15") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "15_mean_30d",
           CASE WHEN count("15") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("15") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "15_std_30d",
           CASE WHEN count("16") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("16") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "16_mean_30d",
           CASE WHEN count("16") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("16") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "16_std_30d",
           CASE WHEN count("17") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("17") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "17_mean_30d",
           CASE WHEN count("17") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("17") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "17_std_30d",
           CASE WHEN count("18") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("18") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "18_mean_30d",
           CASE WHEN count("18") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("18") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "18_std_30d",
           CASE WHEN count("19") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("19") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "19_mean_30d",
           CASE WHEN count("19") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("19") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "19_std_30d",
           CASE WHEN count("20") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN avg("20") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "20_mean_30d",
           CASE WHEN count("20") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) = 30 THEN stddev_samp("20") OVER (PARTITION BY case_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) END AS "20_std_30d",
           is_anomaly
    FROM labeled
),
event_features AS (
    SELECT * FROM features WHERE "01_mean_30d" IS NOT NULL AND "01_std_30d" IS NOT NULL AND "02_mean_30d" IS NOT NULL AND "02_std_30d" IS NOT NULL AND "03_mean_30d" IS NOT NULL AND "03_std_30d" IS NOT NULL AND "04_mean_30d" IS NOT NULL AND "04_std_30d" IS NOT NULL AND "05_mean_30d" IS NOT NULL AND "05_std_30d" IS NOT NULL AND "06_mean_30d" IS NOT NULL AND "06_std_30d" IS NOT NULL AND "07_mean_30d" IS NOT NULL AND "07_std_30d" IS NOT NULL AND "08_mean_30d" IS NOT NULL AND "08_std_30d" IS NOT NULL AND "09_mean_30d" IS NOT NULL AND "09_std_30d" IS NOT NULL AND "10_mean_30d" IS NOT NULL AND "10_std_30d" IS NOT NULL AND "11_mean_30d" IS NOT NULL AND "11_std_30d" IS NOT NULL AND "12_mean_30d" IS NOT NULL AND "12_std_30d" IS NOT NULL AND "13_mean_30d" IS NOT NULL AND "13_std_30d" IS NOT NULL AND "14_mean_30d" IS NOT NULL AND "14_std_30d" IS NOT NULL AND "15_mean_30d" IS NOT NULL AND "15_std_30d" IS NOT NULL AND "16_mean_30d" IS NOT NULL AND "16_std_30d" IS NOT NULL AND "17_mean_30d" IS NOT NULL AND "17_std_30d" IS NOT NULL AND "18_mean_30d" IS NOT NULL AND "18_std_30d" IS NOT NULL AND "19_mean_30d" IS NOT NULL AND "19_std_30d" IS NOT NULL AND "20_mean_30d" IS NOT NULL AND "20_std_30d" IS NOT NULL AND is_anomaly IS NOT NULL
),
split AS (
    SELECT case_id, date, is_anomaly, pos,
           CASE WHEN pos < floor(CAST(n AS DOUBLE) * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
    FROM (SELECT case_id, date, is_anomaly,
                 row_number() OVER (ORDER BY date, case_id) - 1 AS pos,
                 count(*) OVER () AS n
          FROM event_features) t
)
SELECT case_id, date, pos, split FROM split
