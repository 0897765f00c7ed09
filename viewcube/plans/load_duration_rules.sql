WITH doc AS (
    SELECT CAST(body AS JSON) AS j
    FROM param_docs
    WHERE doc_name = 'watchtime_config.json' AND json_valid(body)
),
sections AS (
    SELECT kind, o, json_keys(o) AS keys
    FROM (SELECT 'title' AS kind, json_extract(j, '$.title_specific_overrides') AS o FROM doc
          UNION ALL SELECT 'genre', json_extract(j, '$.genre_durations') FROM doc
          UNION ALL SELECT 'content_type', json_extract(j, '$.content_type_durations') FROM doc
          UNION ALL SELECT 'threshold', json_extract(j, '$.subscriber_sanity_checks') FROM doc) AS s
    WHERE json_type(o) = 'OBJECT'
),
entries AS (
    SELECT kind, keys[i] AS key, CAST(i - 1 AS INTEGER) AS position, json_extract(o, '$."' || keys[i] || '"') AS v
    FROM sections, range(1, len(keys) + 1) AS t(i)
)
SELECT kind, key, position,
       CASE WHEN kind = 'title' AND json_type(v) = 'OBJECT'
                THEN TRY_CAST(json_extract_string(v, '$.runtime_min') AS DOUBLE)
            WHEN kind = 'title' AND json_type(v) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(v, '$') AS DOUBLE)
            WHEN kind IN ('genre', 'content_type')
                THEN coalesce(TRY_CAST(json_extract_string(v, '$.effective_view_duration_min') AS DOUBLE),
                              TRY_CAST(json_extract_string(v, '$.avg_runtime_min') AS DOUBLE))
       END AS minutes,
       CASE WHEN kind = 'threshold' THEN TRY_CAST(json_extract_string(v, '$.warning_threshold') AS DOUBLE) END AS warning,
       CASE WHEN kind = 'threshold' THEN TRY_CAST(json_extract_string(v, '$.absolute_max') AS DOUBLE) END AS absolute_max
FROM entries
