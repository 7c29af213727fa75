WITH current_version AS (
    SELECT * FROM news_events QUALIFY row_number() OVER (PARTITION BY GLOBALEVENTID ORDER BY DATEADDED DESC) = 1
),
months AS (
    SELECT least(Actor1CountryCode, Actor2CountryCode) AS country_a,
           greatest(Actor1CountryCode, Actor2CountryCode) AS country_b,
           make_date(CAST(SQLDATE // 10000 AS INTEGER), CAST(SQLDATE // 100 % 100 AS INTEGER), 1) AS month,
           count(*) AS events,
           count(*) FILTER (QuadClass IN (3, 4)) / count(*) AS conflict_share,
           count(*) FILTER (QuadClass = 4) / count(*) AS material_share
    FROM current_version
    WHERE Actor1CountryCode <> Actor2CountryCode
    GROUP BY ALL
)
SELECT m.*, m.conflict_share - p.conflict_share AS change
FROM months m
LEFT JOIN months p
  ON p.country_a = m.country_a AND p.country_b = m.country_b AND p.month = m.month - INTERVAL 1 MONTH
