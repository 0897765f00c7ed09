WITH items AS (
    SELECT unnest(json_extract(body, '$.data[*].data')) AS d
    FROM api_payloads
    WHERE endpoint = 'titles' AND status = 200 AND json_valid(body)
),
titles AS (
    SELECT regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                          '\.0+$', '') AS imdb_text,
           trim(json_extract_string(d, '$.tmdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tmdb_text,
           TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(d, '$.type')) AS DOUBLE)) AS INTEGER) AS type_code
    FROM items
    WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
)
SELECT count(*) AS rows,
       count(*) FILTER (WHERE type_code = 1) AS movies,
       count(*) FILTER (WHERE type_code IS DISTINCT FROM 1) AS shows,
       count(*) FILTER (WHERE imdb_text IS NOT NULL AND imdb_text <> '' AND NOT regexp_matches(imdb_text, '^0+$'))
           AS with_imdb,
       count(*) FILTER (WHERE regexp_matches(tmdb_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) AS with_tmdb
FROM titles
