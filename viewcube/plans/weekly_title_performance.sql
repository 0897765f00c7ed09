WITH w AS (SELECT DISTINCT * FROM weekly_minutes),
per AS (
    SELECT title_uid, period_start,
           CAST(sum(CAST(trunc(minutes_millions::DOUBLE * 1000000.0::DOUBLE
                               / CASE WHEN avg_view_duration_min > 0 THEN avg_view_duration_min::DOUBLE ELSE 15.0::DOUBLE END)
                         AS BIGINT)) AS BIGINT) AS us_views
    FROM w GROUP BY ALL
),
first AS (SELECT title_uid, min(premiere_date) AS premiere FROM title_master GROUP BY ALL)
SELECT per.title_uid, per.period_start, per.us_views, before.us_views AS previous_views,
       CASE WHEN before.us_views > 0 THEN 100.0::DOUBLE * (per.us_views - before.us_views) / before.us_views END AS change_pct,
       CASE WHEN first.premiere <= per.period_start + 6
            THEN CAST(floor((per.period_start + 6 - first.premiere) / 7) + 1 AS INTEGER) END AS release_week,
       CASE WHEN per.us_views IS NOT NULL
            THEN rank() OVER (PARTITION BY per.period_start ORDER BY per.us_views DESC NULLS LAST) END AS week_rank
FROM per
LEFT JOIN per AS before ON before.title_uid = per.title_uid AND before.period_start = per.period_start - 7
LEFT JOIN first ON first.title_uid = per.title_uid
