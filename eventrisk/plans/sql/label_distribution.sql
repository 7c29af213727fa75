SELECT is_anomaly, rows, CAST(row_number() OVER (ORDER BY rows DESC, is_anomaly) AS INTEGER) AS rank
FROM (SELECT is_anomaly, count(*) AS rows FROM labeled_days WHERE is_anomaly IS NOT NULL AND NOT lower(CAST(is_anomaly AS VARCHAR)) = 'nan' GROUP BY is_anomaly) t
