WITH defaults(genre, weekly_rate, floor) AS (
    -- Built-in weekly decay rate and floor per genre.
    VALUES ('reality_tv', 0.08, 0.15), ('documentary', 0.12, 0.10), ('drama', 0.15, 0.05), ('action', 0.18, 0.04),
           ('comedy', 0.22, 0.03), ('horror', 0.25, 0.02), ('thriller', 0.20, 0.035), ('sci_fi', 0.17, 0.045),
           ('romance', 0.19, 0.04), ('animation', 0.14, 0.08), ('family', 0.10, 0.12), ('crime', 0.16, 0.05),
           ('mystery', 0.18, 0.04), ('fantasy', 0.16, 0.06), ('default', 0.15, 0.05)
),
doc AS (
    SELECT json_extract(body, '$.genres') AS g, json_keys(json_extract(body, '$.genres')) AS keys
    FROM param_docs
    WHERE doc_name = 'genre_decay.json' AND json_valid(body)
),
file_rows AS (
    SELECT replace(replace(lower(keys[i]), ' ', '_'), '-', '_') AS genre,
           7.0 * coalesce(TRY_CAST(json_extract_string(g, '$."' || keys[i] || '".lambda_daily') AS DOUBLE), 0.015)
               AS weekly_rate,
           coalesce(TRY_CAST(json_extract_string(g, '$."' || keys[i] || '".baseline_B') AS DOUBLE), 0.05) AS floor,
           i AS position
    FROM doc, range(1, len(keys) + 1) AS t(i)
),
latest_file AS (
    SELECT genre, arg_max(weekly_rate, position) AS weekly_rate, arg_max(floor, position) AS floor
    FROM file_rows GROUP BY genre
)
SELECT genre, weekly_rate::DOUBLE AS weekly_rate, floor::DOUBLE AS floor, 'file' AS source FROM latest_file
UNION ALL
SELECT d.genre, d.weekly_rate::DOUBLE, d.floor::DOUBLE, 'default'
FROM defaults d
WHERE d.genre NOT IN (SELECT genre FROM latest_file)
