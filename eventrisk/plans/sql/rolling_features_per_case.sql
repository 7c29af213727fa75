WITH delivered AS (
    -- NaN read as NULL
    SELECT case_id, date, CASE WHEN lower(CAST(root_01 AS VARCHAR)) = 'nan' THEN NULL ELSE root_01 END AS "01", CASE WHEN lower(CAST(root_02 AS VARCHAR)) = 'nan' THEN NULL ELSE root_02 END AS "02", CASE WHEN lower(CAST(root_03 AS VARCHAR)) = 'nan' THEN NULL ELSE root_03 END AS "03", CASE WHEN lower(CAST(root_04 AS VARCHAR)) = 'nan' THEN NULL ELSE root_04 END AS "04", CASE WHEN lower(CAST(root_05 AS VARCHAR)) = 'nan' THEN NULL ELSE root_05 END AS "05", CASE WHEN lower(CAST(root_06 AS VARCHAR)) = 'nan' THEN NULL ELSE root_06 END AS "06", CASE WHEN lower(CAST(root_07 AS VARCHAR)) = 'nan' THEN NULL ELSE root_07 END AS "07", CASE WHEN lower(CAST(root_08 AS VARCHAR)) = 'nan' THEN NULL ELSE root_08 END AS "08", CASE WHEN lower(CAST(root_09 AS VARCHAR)) = 'nan' THEN NULL ELSE root_09 END AS "09", CASE WHEN lower(CAST(root_10 AS VARCHAR)) = 'nan' THEN NULL ELSE root_10 END AS "10", CASE WHEN lower(CAST(root_11 AS VARCHAR)) = 'nan' THEN NULL ELSE root_11 END AS "11", CASE WHEN lower(CAST(root_12 AS VARCHAR)) = 'nan' THEN NULL ELSE root_12 END AS "12", CASE WHEN lower(CAST(root_13 AS VARCHAR)) = 'nan' THEN NULL ELSE root_13 END AS "13", CASE WHEN lower(CAST(root_14 AS VARCHAR)) = 'nan' THEN NULL ELSE root_14 END AS "14", CASE WHEN lower(CAST(root_15 AS VARCHAR)) = 'nan' THEN NULL ELSE root_15 END AS "15", CASE WHEN lower(CAST(root_16 AS VARCHAR)) = 'nan' THEN NULL ELSE root_16 END AS "16", CASE WHEN lower(CAST(root_17 AS VARCHAR)) = 'nan' THEN NULL ELSE root_17 END AS "17", CASE WHEN lower(CAST(root_18 AS VARCHAR)) = 'nan' THEN NULL ELSE root_18 END AS "18", CASE WHEN lower(CAST(root_19 AS VARCHAR)) = 'nan' THEN NULL ELSE root_19 END AS "19", CASE WHEN lower(CAST(root_20 AS VARCHAR)) = 'nan' THEN NULL ELSE root_20 END AS "20",
           CASE WHEN lower(CAST(is_anomaly AS VARCHAR)) = 'nan' THEN NULL ELSE is_anomaly END AS is_anomaly
    FROM labeled_days
),
distinct_days AS (SELECT DISTINCT * FROM delivered),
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
    FROM distinct_days
)
SELECT case_id, date, "01_mean_30d", "01_std_30d", "02_mean_30d", "02_std_30d", "03_mean_30d", "03_std_30d", "04_mean_30d", "04_std_30d", "05_mean_30d", "05_std_30d", "06_mean_30d", "06_std_30d", "07_mean_30d", "07_std_30d", "08_mean_30d", "08_std_30d", "09_mean_30d", "09_std_30d", "10_mean_30d", "10_std_30d", "11_mean_30d", "11_std_30d", "12_mean_30d", "12_std_30d", "13_mean_30d", "13_std_30d", "14_mean_30d", "14_std_30d", "15_mean_30d", "15_std_30d", "16_mean_30d", "16_std_30d", "17_mean_30d", "17_std_30d", "18_mean_30d", "18_std_30d", "19_mean_30d", "19_std_30d", "20_mean_30d", "20_std_30d", is_anomaly FROM features WHERE "01_mean_30d" IS NOT NULL AND "01_std_30d" IS NOT NULL AND "02_mean_30d" IS NOT NULL AND "02_std_30d" IS NOT NULL AND "03_mean_30d" IS NOT NULL AND "03_std_30d" IS NOT NULL AND "04_mean_30d" IS NOT NULL AND "04_std_30d" IS NOT NULL AND "05_mean_30d" IS NOT NULL AND "05_std_30d" IS NOT NULL AND "06_mean_30d" IS NOT NULL AND "06_std_30d" IS NOT NULL AND "07_mean_30d" IS NOT NULL AND "07_std_30d" IS NOT NULL AND "08_mean_30d" IS NOT NULL AND "08_std_30d" IS NOT NULL AND "09_mean_30d" IS NOT NULL AND "09_std_30d" IS NOT NULL AND "10_mean_30d" IS NOT NULL AND "10_std_30d" IS NOT NULL AND "11_mean_30d" IS NOT NULL AND "11_std_30d" IS NOT NULL AND "12_mean_30d" IS NOT NULL AND "12_std_30d" IS NOT NULL AND "13_mean_30d" IS NOT NULL AND "13_std_30d" IS NOT NULL AND "14_mean_30d" IS NOT NULL AND "14_std_30d" IS NOT NULL AND "15_mean_30d" IS NOT NULL AND "15_std_30d" IS NOT NULL AND "16_mean_30d" IS NOT NULL AND "16_std_30d" IS NOT NULL AND "17_mean_30d" IS NOT NULL AND "17_std_30d" IS NOT NULL AND "18_mean_30d" IS NOT NULL AND "18_std_30d" IS NOT NULL AND "19_mean_30d" IS NOT NULL AND "19_std_30d" IS NOT NULL AND "20_mean_30d" IS NOT NULL AND "20_std_30d" IS NOT NULL AND is_anomaly IS NOT NULL
