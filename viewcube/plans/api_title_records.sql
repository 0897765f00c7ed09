WITH items AS (
    SELECT seq, unnest(json_extract(body, '$.data[*].data')) AS d
    FROM api_payloads
    WHERE endpoint = 'titles' AND status = 200 AND json_valid(body)
),
kept AS (
    SELECT * FROM items WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
)
SELECT seq,
       json_extract_string(d, '$.id') AS title_id,
       json_extract_string(d, '$.title') AS title,
       CASE WHEN CASE WHEN regexp_matches(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END = 1 THEN 'movie' ELSE 'tv_show' END AS content_type,
       CASE WHEN regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '') IS NULL OR regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '') = '' OR regexp_matches(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', ''), '^0+$') THEN NULL WHEN regexp_matches(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', ''), '^[0-9]+$') THEN 'tt' || lpad(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', ''), CAST(greatest(length(regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '')), 7) AS INTEGER), '0') ELSE regexp_replace(trim(json_extract_string(d, '$.imdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\.0+$', '') END AS imdb_id,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.tmdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.tmdbId'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END AS tmdb_id,
       json_extract_string(d, '$.premiere') AS premiere,
       json_extract_string(d, '$.description') AS description,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.length'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.length'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END AS length,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.budget'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.budget'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END AS budget,
       json_extract_string(d, '$.updatedAt') AS updated_at,
       json_extract_string(d, '$.country.data.id') AS country_id,
       json_extract_string(d, '$.company.data.id') AS company_id,
       json_extract_string(d, '$.genre.data.id') AS genre_id,
       json_extract_string(d, '$.keyword.data.id') AS keyword_id
FROM kept
