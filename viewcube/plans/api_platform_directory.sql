WITH arrays AS (
    SELECT seq, json_extract(body, '$.data') AS a
    FROM api_payloads
    WHERE endpoint = 'companies' AND status = 200 AND json_valid(body)
),
items AS (
    SELECT seq, i AS pos, json_extract(a, '$[' || i || '].data') AS d
    FROM arrays, range(0, CAST(json_array_length(a) AS BIGINT)) AS t(i)
    WHERE json_type(a) = 'ARRAY'
),
kept AS (
    SELECT * FROM items WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
),
typed AS (
    SELECT seq, pos, json_extract_string(d, '$.id') AS company_id, json_extract_string(d, '$.name') AS name, CASE WHEN regexp_matches(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(trunc(CAST(trim(json_extract_string(d, '$.type'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) AS INTEGER) END AS company_type
    FROM kept
)
SELECT company_id, arg_max(name, [seq, pos]) AS name, arg_max(company_type, [seq, pos]) AS company_type
FROM typed
WHERE company_type IN (1, 2, 3) AND NOT contains(lower(coalesce(name, '')), 'netflix')
GROUP BY company_id
