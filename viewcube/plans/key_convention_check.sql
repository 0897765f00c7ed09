SELECT count(*) - (count(DISTINCT title_uid) + CASE WHEN count(*) FILTER (WHERE title_uid IS NULL) > 0
                                                    THEN 1 ELSE 0 END) AS duplicate_uids,
       count(*) FILTER (WHERE title_type = 'tv_show' AND season_number IS NOT NULL
                        AND NOT coalesce(contains(title_uid, '_s'), false)) AS seasons_missing_marker,
       count(*) FILTER (WHERE title_type = 'movie' AND coalesce(contains(title_uid, '_s'), false)) AS films_with_marker,
       duplicate_uids = 0 AND seasons_missing_marker = 0 AND films_with_marker = 0 AS passed
FROM title_master
