WITH doc AS (
    SELECT json_extract(body, '$.platform_market_share_by_country') AS m
    FROM param_docs
    WHERE doc_name = 'platform_weights.json' AND json_valid(body)
),
doc_countries AS (
    SELECT c AS country, json_extract(m, '$."' || c || '".platforms') AS p
    FROM doc, unnest(json_keys(m)) AS t(c)
    WHERE NOT starts_with(c, '_')
),
entries AS (
    SELECT country, k AS platform, json_extract(p, '$."' || k || '"') AS v
    FROM doc_countries, unnest(json_keys(p)) AS t(k)
    WHERE p IS NOT NULL AND json_type(p) = 'OBJECT'
),
shares AS (
    SELECT upper(country) AS country,
           replace(replace(lower(platform), ' ', '_'), '+', '_plus') AS platform,
           max(CASE WHEN json_type(v) = 'OBJECT'
                        THEN coalesce(TRY_CAST(json_extract_string(v, '$.normalized_percent') AS DOUBLE), 0.0)
                    ELSE CAST(json_extract_string(v, '$') AS DOUBLE) END / 100.0) AS share
    FROM entries
    WHERE json_type(v) IN ('OBJECT', 'UBIGINT', 'BIGINT', 'DOUBLE')
    GROUP BY ALL
),
known AS (
    SELECT DISTINCT country FROM shares
),
title_rows AS (
    SELECT t.title_uid, c.country, t.platform
    FROM title_master t, (VALUES ('US'), ('GB'), ('DE'), ('JP'), ('BR'), ('FR')) AS c(country)
)
SELECT r.title_uid, r.country, r.platform, coalesce(s.share, 0.10)::DOUBLE AS share
FROM title_rows r
LEFT JOIN known k ON k.country = upper(r.country)
LEFT JOIN shares s
       ON s.country = CASE WHEN k.country IS NOT NULL THEN upper(r.country) ELSE 'ROW' END
      AND s.platform = replace(replace(lower(r.platform), ' ', '_'), '+', '_plus')
