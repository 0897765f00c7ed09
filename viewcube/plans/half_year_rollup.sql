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
)
SELECT title_uid, year, CASE WHEN period IN ('q1', 'q2') THEN 'h1' ELSE 'h2' END AS period,
       CAST(sum(views) AS BIGINT) AS views
FROM quarterly
GROUP BY ALL
