WITH rows AS (
    SELECT seq, status,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS d
    FROM api_payloads
    WHERE endpoint = 'seasons'
)
SELECT seq, status,
       CASE WHEN status = 200 AND json_type(d) = 'OBJECT' THEN CASE WHEN regexp_matches(trim(json_extract_string(d, '$.id'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.id'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS BIGINT) END END AS tmdb_id,
       CASE WHEN status = 200 AND json_type(d) = 'OBJECT'
                THEN greatest(coalesce(CASE WHEN regexp_matches(trim(json_extract_string(d, '$.seasons'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.seasons'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END, 1), 1)
            WHEN status = 404 THEN 1 END AS seasons
FROM rows
