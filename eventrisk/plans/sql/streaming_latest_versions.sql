SELECT GLOBALEVENTID, DATEADDED, SQLDATE, EventRootCode, NumMentions, AvgTone
FROM (SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED DESC) AS rn FROM news_events) t
WHERE rn = 1
