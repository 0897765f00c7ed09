SELECT title_uid, title_type, season_number,
       CASE WHEN title_type = 'movie' THEN 'movie'
            WHEN title_type = 'tv_show' AND (season_number IS NULL OR season_number = '' OR season_number = '0')
                THEN 'needs_split'
            WHEN title_type = 'tv_show' THEN 'split'
            ELSE 'other' END AS need
FROM show_totals
