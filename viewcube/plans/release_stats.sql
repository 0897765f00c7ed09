WITH g AS (
    SELECT coalesce(status IN ('Announced', 'In Production', 'Planned', 'Upcoming', 'Post Production', 'Pilot',
                               'In Development', 'Pre-Production', 'Filming', 'Script'), false) AS by_status,
           coalesce(premiere_date > DATE '2026-01-15', false) AS by_premiere,
           coalesce(start_year > 2026, false) AS by_year
    FROM title_master
)
SELECT count(*) AS total,
       count(*) FILTER (WHERE NOT (by_status OR by_premiere OR by_year)) AS released,
       count(*) FILTER (WHERE by_status OR by_premiere OR by_year) AS blocked,
       CASE WHEN count(*) > 0
            THEN 100.0::DOUBLE * count(*) FILTER (WHERE by_status OR by_premiere OR by_year) / count(*)
            ELSE 0.0::DOUBLE END AS pct_blocked,
       count(*) FILTER (WHERE by_status) AS by_status,
       count(*) FILTER (WHERE by_premiere) AS by_premiere,
       count(*) FILTER (WHERE by_year) AS by_year
FROM g
