WITH wide AS (
    SELECT title_uid, COLUMNS('^views_(q[1-4]|h[12])_[0-9]{4}_[a-z]+(_.+)?$')::DOUBLE
    FROM title_master
),
cells AS (
    SELECT title_uid, cell, views
    FROM wide UNPIVOT INCLUDE NULLS (views FOR cell IN (COLUMNS(* EXCLUDE (title_uid))))
)
SELECT title_uid,
       CASE WHEN starts_with(regexp_extract(cell, '^views_([qh][1-4])_', 1), 'q') THEN 'quarter' ELSE 'half' END
           AS period_type,
       regexp_extract(cell, '^views_([qh][1-4])_', 1) AS period,
       CAST(regexp_extract(cell, '^views_[qh][1-4]_([0-9]{4})_', 1) AS INTEGER) AS year,
       upper(regexp_extract(cell, '^views_[qh][1-4]_[0-9]{4}_([a-z]+)', 1)) AS country,
       nullif(regexp_extract(cell, '^views_[qh][1-4]_[0-9]{4}_[a-z]+_(.+)$', 1), '') AS platform,
       views
FROM cells
