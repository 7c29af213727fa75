WITH delivered AS (
    -- NaN read as NULL
    SELECT case_id, date, CASE WHEN lower(CAST(root_01 AS VARCHAR)) = 'nan' THEN NULL ELSE root_01 END AS "01", CASE WHEN lower(CAST(root_02 AS VARCHAR)) = 'nan' THEN NULL ELSE root_02 END AS "02", CASE WHEN lower(CAST(root_03 AS VARCHAR)) = 'nan' THEN NULL ELSE root_03 END AS "03", CASE WHEN lower(CAST(root_04 AS VARCHAR)) = 'nan' THEN NULL ELSE root_04 END AS "04", CASE WHEN lower(CAST(root_05 AS VARCHAR)) = 'nan' THEN NULL ELSE root_05 END AS "05", CASE WHEN lower(CAST(root_06 AS VARCHAR)) = 'nan' THEN NULL ELSE root_06 END AS "06", CASE WHEN lower(CAST(root_07 AS VARCHAR)) = 'nan' THEN NULL ELSE root_07 END AS "07", CASE WHEN lower(CAST(root_08 AS VARCHAR)) = 'nan' THEN NULL ELSE root_08 END AS "08", CASE WHEN lower(CAST(root_09 AS VARCHAR)) = 'nan' THEN NULL ELSE root_09 END AS "09", CASE WHEN lower(CAST(root_10 AS VARCHAR)) = 'nan' THEN NULL ELSE root_10 END AS "10", CASE WHEN lower(CAST(root_11 AS VARCHAR)) = 'nan' THEN NULL ELSE root_11 END AS "11", CASE WHEN lower(CAST(root_12 AS VARCHAR)) = 'nan' THEN NULL ELSE root_12 END AS "12", CASE WHEN lower(CAST(root_13 AS VARCHAR)) = 'nan' THEN NULL ELSE root_13 END AS "13", CASE WHEN lower(CAST(root_14 AS VARCHAR)) = 'nan' THEN NULL ELSE root_14 END AS "14", CASE WHEN lower(CAST(root_15 AS VARCHAR)) = 'nan' THEN NULL ELSE root_15 END AS "15", CASE WHEN lower(CAST(root_16 AS VARCHAR)) = 'nan' THEN NULL ELSE root_16 END AS "16", CASE WHEN lower(CAST(root_17 AS VARCHAR)) = 'nan' THEN NULL ELSE root_17 END AS "17", CASE WHEN lower(CAST(root_18 AS VARCHAR)) = 'nan' THEN NULL ELSE root_18 END AS "18", CASE WHEN lower(CAST(root_19 AS VARCHAR)) = 'nan' THEN NULL ELSE root_19 END AS "19", CASE WHEN lower(CAST(root_20 AS VARCHAR)) = 'nan' THEN NULL ELSE root_20 END AS "20",
           CASE WHEN lower(CAST(is_anomaly AS VARCHAR)) = 'nan' THEN NULL ELSE is_anomaly END AS is_anomaly
    FROM labeled_days
),
distinct_days AS (SELECT DISTINCT * FROM delivered)
SELECT case_id, count(*) AS days, count_if(is_anomaly = 1) AS positives,
       count_if(NOT (is_anomaly IS NOT NULL AND is_anomaly IN (0, 1))) AS invalid, min(date) AS first_date, max(date) AS last_date
FROM distinct_days GROUP BY case_id
