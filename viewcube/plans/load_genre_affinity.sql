WITH doc AS (
    SELECT json_extract(body, '$.genre_platform_affinity') AS a
    FROM param_docs
    WHERE doc_name = 'platform_weights.json' AND json_valid(body)
),
genres AS (
    SELECT g AS genre, json_extract(a, '$."' || g || '"') AS inner_map
    FROM doc, unnest(json_keys(a)) AS t(g)
),
entries AS (
    SELECT genre, k AS key, json_extract(inner_map, '$."' || k || '"') AS v
    FROM genres, unnest(json_keys(inner_map)) AS t(k)
    WHERE json_type(inner_map) = 'OBJECT'
)
SELECT genre,
       CASE WHEN key = '_default' THEN NULL ELSE key END AS platform,
       CAST(json_extract_string(v, '$') AS DOUBLE) AS affinity,
       key = '_default' AS is_default
FROM entries
WHERE (key = '_default' OR NOT starts_with(key, '_'))
  AND json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
