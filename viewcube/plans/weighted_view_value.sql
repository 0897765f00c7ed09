WITH lambdas AS (
    SELECT k AS key, max(TRY_CAST(json_extract_string(g, '$."' || k || '".lambda_daily') AS DOUBLE)) AS lam
    FROM (SELECT json_extract(body, '$.genres') AS g
          FROM param_docs
          WHERE doc_name = 'genre_decay.json' AND json_valid(body)) AS d,
         unnest(json_keys(g)) AS t(k)
    GROUP BY k
),
weights(platform_key, weight) AS (
    -- Platform weights of the view value.
    VALUES ('netflix', 1.10::DOUBLE), ('hulu', 1.02::DOUBLE), ('disney_plus', 1.08::DOUBLE), ('hbo_max', 1.12::DOUBLE),
           ('peacock', 0.98::DOUBLE), ('paramount_plus', 1.00::DOUBLE), ('apple_tv_plus', 1.15::DOUBLE),
           ('amazon_prime', 1.05::DOUBLE)
),
titles AS (
    SELECT m.title_uid, s.base_views, m.completion_rate, m.platform, m.premiere_date,
           CASE WHEN len(m.genres) > 0 THEN replace(lower(m.genres[1]), ' ', '_') ELSE 'drama_serial' END AS genre_key
    FROM title_master m
    JOIN seed_views s ON s.title_uid = m.title_uid
),
decayed AS (
    SELECT t.*,
           least(greatest(1.0::DOUBLE - exp(-coalesce(l.lam, 0.019::DOUBLE)
                                            * coalesce(CAST(DATE '2026-01-15' - t.premiere_date AS DOUBLE), 365.0::DOUBLE)),
                          0.0::DOUBLE), 1.0::DOUBLE) AS decay
    FROM titles t
    LEFT JOIN lambdas l ON l.key = t.genre_key
)
SELECT d.title_uid,
       CASE WHEN d.base_views IS NULL THEN NULL
            ELSE d.base_views * coalesce(d.completion_rate, 0.70::DOUBLE) * coalesce(w.weight, 1.0::DOUBLE)
                 * (1.0::DOUBLE / greatest(d.decay, 0.01::DOUBLE)) END AS value
FROM decayed d
LEFT JOIN weights w ON w.platform_key = lower(d.platform)
