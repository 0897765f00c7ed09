WITH wide AS (
    SELECT title_uid, COLUMNS('^views_(q[1-4]|h[12])_[0-9]{4}_[a-z]+(_.+)?$')::DOUBLE
    FROM title_master
),
cells AS (
    SELECT title_uid, cell, views
    FROM wide UNPIVOT INCLUDE NULLS (views FOR cell IN (COLUMNS(* EXCLUDE (title_uid))))
),
long_rows AS (
    SELECT title_uid,
           regexp_extract(cell, '^views_([qh][1-4])_', 1) AS period,
           CAST(regexp_extract(cell, '^views_[qh][1-4]_([0-9]{4})_', 1) AS INTEGER) AS year,
           upper(regexp_extract(cell, '^views_[qh][1-4]_[0-9]{4}_([a-z]+)', 1)) AS country,
           nullif(regexp_extract(cell, '^views_[qh][1-4]_[0-9]{4}_[a-z]+_(.+)$', 1), '') AS platform,
           views
    FROM cells
    WHERE views IS NOT NULL
),
starts AS (
    SELECT title_uid, max(start_year) AS start_year FROM title_master GROUP BY title_uid
)
SELECT DISTINCT l.title_uid, l.period, l.year, l.country, l.platform, l.views, s.start_year
FROM long_rows l
JOIN starts s ON s.title_uid = l.title_uid
WHERE s.start_year > l.year
