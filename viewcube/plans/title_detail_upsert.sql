WITH arrays AS (
    SELECT seq, json_extract(body, '$.data') AS a
    FROM api_payloads
    WHERE endpoint = 'titles' AND status = 200 AND json_valid(body)
),
items AS (
    SELECT seq, i AS pos, json_extract(a, '$[' || i || '].data') AS d
    FROM arrays, range(0, CAST(json_array_length(a) AS BIGINT)) AS t(i)
    WHERE json_type(a) = 'ARRAY'
),
kept AS (
    SELECT * FROM items WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
),
records AS (
    SELECT seq, pos, json_extract_string(d, '$.id') AS title_id, json_extract_string(d, '$.title') AS title, CASE WHEN CASE WHEN regexp_matches(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END = 1 THEN 'movie' ELSE 'tv_show' END AS content_type,
           CASE WHEN regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '') IS NULL OR regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '') = '' OR regexp_matches(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', ''), '^0+$') THEN NULL WHEN regexp_matches(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', ''), '^[0-9]+$') THEN 'tt' || lpad(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', ''), CAST(greatest(length(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '')), 7) AS INTEGER), '0') ELSE regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '') END AS imdb_id, CASE WHEN regexp_matches(trim(json_extract_string(d, '$.tmdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.tmdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END AS tmdb_id, json_extract_string(d, '$.premiere') AS premiere,
           CASE WHEN regexp_matches(trim(json_extract_string(d, '$.length'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.length'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END AS length
    FROM kept
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY seq DESC, pos DESC) AS rn
    FROM records
    WHERE title_id IS NOT NULL
)
SELECT title_id, seq, title, content_type, imdb_id, tmdb_id, premiere, length
FROM ranked
WHERE rn = 1
