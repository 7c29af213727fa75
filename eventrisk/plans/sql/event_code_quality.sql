SELECT make_date(CAST(SQLDATE // 10000 AS INTEGER), CAST(SQLDATE // 100 % 100 AS INTEGER), 1) AS month,
       CASE WHEN EventRootCode IS NULL THEN 'null'
            WHEN EventRootCode IN ('01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20') THEN 'valid'
            WHEN length(EventRootCode) = 1 AND lpad(EventRootCode, 2, '0') IN ('01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12', '13', '14', '15', '16', '17', '18', '19', '20') THEN 'padded'
            ELSE 'invalid' END AS kind,
       count(*) AS records
FROM news_events
GROUP BY ALL
