SELECT GLOBALEVENTID, SQLDATE, EventRootCode, QuadClass, Actor1CountryCode, Actor2CountryCode, ActionGeo_CountryCode, NumMentions, AvgTone, DATEADDED
FROM (SELECT *, row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED DESC) AS rn FROM news_events) t
WHERE rn = 1
