WITH items AS (
    SELECT req_platform AS platform,
           upper(req_country) AS country,
           unnest(json_extract(body, '$.data[*].data')) AS d
    FROM api_payloads
    WHERE endpoint = 'rankings' AND status = 200 AND json_valid(body)
),
kept AS (
    SELECT * FROM items WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'
)
SELECT count(*) AS rows,
       count(DISTINCT json_extract_string(d, '$.movie.data.id')) AS titles,
       count(DISTINCT platform) AS platforms,
       count(DISTINCT country) AS countries,
       count(*) FILTER (WHERE TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(d, '$.type')) AS DOUBLE)) AS INTEGER) = 1) AS movies,
       count(*) FILTER (WHERE TRY_CAST(trunc(TRY_CAST(trim(json_extract_string(d, '$.type')) AS DOUBLE)) AS INTEGER) IS DISTINCT FROM 1) AS shows,
       min(TRY_CAST(json_extract_string(d, '$.date.from') AS DATE)) AS earliest,
       max(TRY_CAST(json_extract_string(d, '$.date.to') AS DATE)) AS latest
FROM kept
