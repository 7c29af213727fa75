SELECT GLOBALEVENTID, DATEADDED, SQLDATE, EventRootCode, NumMentions FROM (SELECT DISTINCT * FROM news_events) t
