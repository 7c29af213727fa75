SELECT CASE WHEN lower(CAST(is_anomaly AS VARCHAR)) = 'nan' THEN NULL ELSE is_anomaly END AS is_anomaly, count(*) AS rows, count(DISTINCT case_id) AS cases
FROM labeled_days
WHERE is_anomaly IS NULL OR lower(CAST(is_anomaly AS VARCHAR)) = 'nan' OR is_anomaly NOT IN (0, 1)
GROUP BY 1
