WITH country_rows AS (
    -- each event row once per distinct non-NULL country value among its three columns
    SELECT DISTINCT ON (rid, country) *
    FROM (
        SELECT rid, SQLDATE, EventRootCode, QuadClass, unnest([Actor1CountryCode, Actor2CountryCode, ActionGeo_CountryCode]) AS country
        FROM (SELECT row_number() OVER () AS rid, * FROM news_events) e
    ) t
    WHERE country IS NOT NULL
)
SELECT country, make_date(CAST(SQLDATE // 10000 AS INTEGER), CAST(SQLDATE // 100 % 100 AS INTEGER), CAST(SQLDATE % 100 AS INTEGER)) AS date,
       count_if(QuadClass = 1) / count(*) AS q1,
           count_if(QuadClass = 2) / count(*) AS q2,
           count_if(QuadClass = 3) / count(*) AS q3,
           count_if(QuadClass = 4) / count(*) AS q4
FROM country_rows
GROUP BY country, SQLDATE
