WITH w AS (SELECT DISTINCT * FROM weekly_minutes),
us AS (
    SELECT title_uid, platform, period_start,
           CAST(trunc(minutes_millions::DOUBLE * 1000000.0::DOUBLE
                      / CASE WHEN avg_view_duration_min > 0 THEN avg_view_duration_min::DOUBLE ELSE 15.0::DOUBLE END)
                AS BIGINT) AS us_views
    FROM w
),
subscribers AS (
    SELECT * FROM (VALUES ('netflix', 92, 325), ('disney_plus', 57, 125), ('prime_video', 110, 200), ('max', 74, 128),
                          ('hbo_max', 74, 128), ('paramount_plus', 51, 78), ('hulu', 52, 52), ('peacock', 41, 41),
                          ('apple_tv_plus', 25, 50)) AS t(name, us, global)
),
scoped AS (
    SELECT title_uid, platform, period_start, 'us' AS scope, us_views::DOUBLE AS views, s.us AS millions
    FROM us LEFT JOIN subscribers s ON s.name = replace(replace(lower(platform), ' ', '_'), '+', '_plus')
    UNION ALL
    SELECT title_uid, platform, period_start, 'global', us_views / 0.37::DOUBLE, s.global
    FROM us LEFT JOIN subscribers s ON s.name = replace(replace(lower(platform), ' ', '_'), '+', '_plus')
),
rated AS (SELECT *, views / (millions * 1000000.0::DOUBLE) AS r FROM scoped)
SELECT title_uid, platform, period_start, scope, views,
       CASE WHEN millions IS NULL THEN 0.0::DOUBLE ELSE r END AS ratio,
       CASE WHEN millions IS NULL THEN 'UNKNOWN' WHEN r <= 0.8 THEN 'PASS' WHEN r <= 2.0 THEN 'WARNING'
            ELSE 'FAIL_IMPOSSIBLE' END AS status
FROM rated
