SELECT title_uid, status,
       coalesce(status IN ('Announced', 'In Production', 'Planned', 'Upcoming', 'Post Production', 'Pilot',
                           'In Development', 'Pre-Production', 'Filming', 'Script'), false) AS by_status,
       coalesce(premiere_date > DATE '2026-01-15', false) AS by_premiere,
       coalesce(start_year > 2026, false) AS by_year,
       (by_status OR by_premiere OR by_year) AS blocked
FROM title_master
