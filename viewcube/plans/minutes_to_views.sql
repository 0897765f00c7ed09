WITH doc AS (
    SELECT CAST(body AS JSON) AS j
    FROM param_docs
    WHERE doc_name = 'watchtime_config.json' AND json_valid(body)
),
title_doc AS (
    SELECT json_extract(j, '$.title_specific_overrides') AS o,
           json_keys(json_extract(j, '$.title_specific_overrides')) AS keys
    FROM doc
),
title_rules AS (
    SELECT i AS position, keys[i] AS key,
           coalesce(CASE WHEN json_type(json_extract(o, '$."' || keys[i] || '"')) = 'OBJECT'
                         THEN TRY_CAST(json_extract_string(o, '$."' || keys[i] || '".runtime_min') AS DOUBLE)
                         ELSE TRY_CAST(json_extract_string(o, '$."' || keys[i] || '"') AS DOUBLE) END,
                    34.0::DOUBLE) AS minutes
    FROM title_doc, range(1, len(keys) + 1) AS t(i)
),
kind_rules AS (
    SELECT kind, k AS key,
           coalesce(TRY_CAST(json_extract_string(o, '$."' || k || '".effective_view_duration_min') AS DOUBLE),
                    TRY_CAST(json_extract_string(o, '$."' || k || '".avg_runtime_min') AS DOUBLE),
                    34.0::DOUBLE) AS minutes
    FROM (SELECT 'genre' AS kind, json_extract(j, '$.genre_durations') AS o FROM doc
          UNION ALL
          SELECT 'content_type', json_extract(j, '$.content_type_durations') FROM doc) AS d,
         unnest(json_keys(o)) AS t(k)
),
w AS (
    SELECT row_number() OVER () AS rid, * FROM watch_minutes
),
exact_hit AS (
    SELECT w.rid, min_by(r.minutes, r.position) AS minutes
    FROM w JOIN title_rules r ON r.key = w.title GROUP BY w.rid
),
partial_hit AS (
    SELECT w.rid, min_by(r.minutes, r.position) AS minutes
    FROM w JOIN title_rules r ON contains(w.title, r.key) GROUP BY w.rid
),
resolved AS (
    SELECT w.title, w.platform, w.total_minutes,
           CASE WHEN e.rid IS NOT NULL OR p.rid IS NOT NULL THEN coalesce(e.minutes, p.minutes)
                WHEN g.key IS NOT NULL THEN g.minutes
                WHEN c.key IS NOT NULL THEN c.minutes
                ELSE 34.0::DOUBLE END AS duration_used,
           CASE WHEN e.rid IS NOT NULL OR p.rid IS NOT NULL THEN 'title_override'
                WHEN g.key IS NOT NULL THEN 'genre'
                WHEN c.key IS NOT NULL THEN 'content_type'
                ELSE 'default' END AS method
    FROM w
    LEFT JOIN exact_hit e ON e.rid = w.rid
    LEFT JOIN partial_hit p ON p.rid = w.rid
    LEFT JOIN kind_rules g
           ON g.kind = 'genre' AND w.genre <> ''
          AND g.key = replace(replace(lower(w.genre), ' ', '_'), '-', '_')
    LEFT JOIN kind_rules c
           ON c.kind = 'content_type' AND c.key = replace(lower(coalesce(w.content_type, 'tv_show')), ' ', '_')
),
estimated AS (
    SELECT *, total_minutes / CASE WHEN duration_used <= 0 THEN 34.0::DOUBLE ELSE duration_used END AS views_exact,
           total_minutes / 15.0::DOUBLE AS legacy_exact
    FROM resolved
)
SELECT title, platform, duration_used, method,
       CAST(trunc(views_exact) AS BIGINT) AS views,
       CAST(trunc(legacy_exact) AS BIGINT) AS legacy_views,
       CASE WHEN views_exact > 0 THEN floor((legacy_exact / views_exact) * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE
            ELSE 0.0::DOUBLE END AS inflation
FROM estimated
