WITH quarterly AS (
WITH released AS (
    SELECT * FROM title_master
    WHERE NOT (coalesce(status IN ('Announced', 'In Production', 'Planned', 'Upcoming', 'Post Production', 'Pilot',
                                   'In Development', 'Pre-Production', 'Filming', 'Script'), false)
               OR coalesce(premiere_date > DATE '2026-01-15', false)
               OR coalesce(start_year > 2026, false))
),
periods AS (
    SELECT y AS year, q.period, q.w
    FROM unnest([2023, 2024, 2025, 2026]) AS t(y),
         (VALUES ('q1', 0.95::DOUBLE), ('q2', 0.98::DOUBLE), ('q3', 1.00::DOUBLE), ('q4', 1.07::DOUBLE)) AS q(period, w)
)
SELECT r.title_uid, p.year::INTEGER AS year, p.period,
       CAST(trunc(s.base_views * coalesce(r.studio_weight, 1.0::DOUBLE) * coalesce(r.genre_factor, 1.0::DOUBLE) * p.w)
            AS BIGINT) AS views
FROM released r JOIN seed_views s ON r.title_uid = s.title_uid, periods p
),
global_rows AS (
    SELECT title_uid, year, period, CAST(sum(views) AS BIGINT) AS views FROM quarterly GROUP BY ALL
    UNION ALL
    SELECT title_uid, year, CASE WHEN period IN ('q1', 'q2') THEN 'h1' ELSE 'h2' END, CAST(sum(views) AS BIGINT)
    FROM quarterly GROUP BY ALL
),
pct AS (
    SELECT * FROM (VALUES ('US', 37.0::DOUBLE), ('CA', 3.5::DOUBLE), ('GB', 6.5::DOUBLE), ('DE', 4.5::DOUBLE),
                          ('FR', 3.5::DOUBLE), ('ES', 2.0::DOUBLE), ('IT', 2.0::DOUBLE), ('NL', 1.0::DOUBLE),
                          ('SE', 0.7::DOUBLE), ('CN', 12.5::DOUBLE), ('IN', 8.0::DOUBLE), ('JP', 4.0::DOUBLE),
                          ('KR', 1.8::DOUBLE), ('SG', 0.5::DOUBLE), ('BR', 5.0::DOUBLE), ('MX', 3.0::DOUBLE),
                          ('AU', 2.5::DOUBLE), ('ROW', 2.0::DOUBLE)) AS t(country, percent)
),
country_rows AS (
    SELECT g.title_uid, g.year, g.period, p.country,
           CAST(trunc(g.views::DOUBLE * (p.percent / 100.0::DOUBLE)) AS BIGINT) AS views
    FROM global_rows g, pct p
)
SELECT * FROM country_rows
