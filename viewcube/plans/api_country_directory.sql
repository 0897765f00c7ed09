WITH arrays AS (
    SELECT seq, json_extract(body, '$.data') AS a
    FROM api_payloads
    WHERE endpoint = 'countries' AND status = 200 AND json_valid(body)
),
items AS (
    SELECT seq, i AS pos, json_extract(a, '$[' || i || '].data') AS d
    FROM arrays, range(0, CAST(json_array_length(a) AS BIGINT)) AS t(i)
    WHERE json_type(a) = 'ARRAY'
),
kept AS (
    SELECT * FROM items WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
)
SELECT DISTINCT json_extract_string(d, '$.id') AS country_id, upper(json_extract_string(d, '$.code')) AS code
FROM kept
WHERE json_extract_string(d, '$.code') IS NOT NULL AND json_extract_string(d, '$.code') <> ''
  AND upper(json_extract_string(d, '$.code')) IN ('US', 'CA', 'GB', 'DE', 'FR', 'ES', 'IT', 'NL', 'SE', 'CN', 'IN', 'JP', 'KR', 'SG',
                                 'BR', 'MX', 'AU', 'HK', 'IE', 'RU', 'TR')
