WITH items AS (
    SELECT seq, req_platform, req_country, unnest(json_extract(body, '$.data[*].data')) AS d
    FROM api_payloads
    WHERE endpoint = 'rankings' AND status = 200 AND json_valid(body)
),
kept AS (
    SELECT * FROM items WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
)
SELECT seq,
       json_extract_string(d, '$.movie.data.id') AS title_id,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.ranking'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.ranking'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END AS chart_rank,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.value'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.value'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END AS points,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.valueTotal'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.valueTotal'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END AS points_total,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.days'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.days'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END AS days,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.countries'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.countries'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END AS countries,
       CASE WHEN CASE WHEN regexp_matches(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END = 1 THEN 'movie' ELSE 'tv_show' END AS content_type,
       CASE WHEN CASE WHEN regexp_matches(trim(json_extract_string(d, '$.audience'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.audience'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END = 2 THEN 'kids' ELSE 'general' END AS audience,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.date.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.date.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END AS date_type,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.date.from'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(json_extract_string(d, '$.date.from'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DATE) END AS date_from,
       CASE WHEN regexp_matches(trim(json_extract_string(d, '$.date.to'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(trim(json_extract_string(d, '$.date.to'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DATE) END AS date_to,
       req_platform AS platform,
       upper(req_country) AS country
FROM kept
