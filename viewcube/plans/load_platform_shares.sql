WITH doc AS (
    SELECT json_extract(body, '$.platform_market_share_by_country') AS m
    FROM param_docs
    WHERE doc_name = 'platform_weights.json' AND json_valid(body)
),
countries AS (
    SELECT c AS country, json_extract(m, '$."' || c || '".platforms') AS p
    FROM doc, unnest(json_keys(m)) AS t(c)
    WHERE NOT starts_with(c, '_')
),
entries AS (
    SELECT country, k AS platform, json_extract(p, '$."' || k || '"') AS v
    FROM countries, unnest(json_keys(p)) AS t(k)
    WHERE p IS NOT NULL AND json_type(p) = 'OBJECT'
)
SELECT country, platform,
       CASE WHEN json_type(v) = 'OBJECT'
                THEN coalesce(TRY_CAST(json_extract_string(v, '$.normalized_percent') AS DOUBLE), 0.0)
            WHEN json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(v, '$') AS DOUBLE)
       END / 100.0 AS share
FROM entries
WHERE json_type(v) IN ('OBJECT', 'UBIGINT', 'BIGINT', 'DOUBLE')
