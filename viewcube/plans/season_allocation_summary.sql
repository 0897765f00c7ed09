WITH lk AS (
    SELECT tmdb_id, arg_max(number_of_seasons, seq) AS n
    FROM season_lookup WHERE number_of_seasons > 0 GROUP BY tmdb_id
),
s AS (
    SELECT st.*,
           CASE WHEN title_type = 'movie' THEN 'movie'
                WHEN title_type = 'tv_show' AND (season_number IS NULL OR season_number = '' OR season_number = '0')
                    THEN 'needs_split'
                WHEN title_type = 'tv_show' THEN 'split'
                ELSE 'other' END AS need,
           CASE WHEN regexp_full_match(trim(tmdb_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trunc(CAST(trim(tmdb_id) AS DOUBLE)) AS BIGINT) END AS tk
    FROM show_totals st
),
j AS (
    SELECT s.need, coalesce(s.max_seasons > 0, false) AS own, lk.n,
           CASE WHEN coalesce(s.max_seasons > 0, false) THEN s.max_seasons WHEN lk.n IS NOT NULL THEN lk.n ELSE 1 END
               AS seasons
    FROM s LEFT JOIN lk ON s.tk = lk.tmdb_id
)
SELECT count(*) FILTER (WHERE need = 'needs_split') AS shows_split,
       coalesce(sum(seasons) FILTER (WHERE need = 'needs_split'), 0)::BIGINT AS seasons_created,
       (coalesce(sum(seasons) FILTER (WHERE need = 'needs_split'), 0)
        + count(*) FILTER (WHERE need <> 'needs_split'))::BIGINT AS final_rows,
       count(*) FILTER (WHERE need = 'split') AS shows_with_season,
       count(*) FILTER (WHERE need = 'movie') AS movies,
       count(*) FILTER (WHERE need = 'other') AS other_rows,
       count(*) FILTER (WHERE need = 'needs_split' AND NOT own AND n IS NOT NULL) AS lookup_hits,
       count(*) FILTER (WHERE need = 'needs_split' AND NOT own AND n IS NULL) AS defaulted
FROM j
