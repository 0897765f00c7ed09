WITH w AS (SELECT DISTINCT * FROM weekly_minutes),
us AS (
    SELECT title_uid, platform, period_start,
           CAST(trunc(minutes_millions::DOUBLE * 1000000.0::DOUBLE
                      / CASE WHEN avg_view_duration_min > 0 THEN avg_view_duration_min::DOUBLE ELSE 15.0::DOUBLE END)
                AS BIGINT) AS us_views
    FROM w
),
pct AS (
    SELECT * FROM (VALUES ('US', 37.0::DOUBLE), ('CA', 3.5::DOUBLE), ('GB', 6.5::DOUBLE), ('DE', 4.5::DOUBLE),
                          ('FR', 3.5::DOUBLE), ('ES', 2.0::DOUBLE), ('IT', 2.0::DOUBLE), ('NL', 1.0::DOUBLE),
                          ('SE', 0.7::DOUBLE), ('CN', 12.5::DOUBLE), ('IN', 8.0::DOUBLE), ('JP', 4.0::DOUBLE),
                          ('KR', 1.8::DOUBLE), ('SG', 0.5::DOUBLE), ('BR', 5.0::DOUBLE), ('MX', 3.0::DOUBLE),
                          ('AU', 2.5::DOUBLE), ('ROW', 2.0::DOUBLE)) AS t(country, percent)
)
SELECT us.title_uid, us.platform, us.period_start, us.us_views, p.country,
       CAST(trunc(us.us_views::DOUBLE / 0.37::DOUBLE * p.percent / 100.0::DOUBLE) AS BIGINT) AS views
FROM us, pct p
