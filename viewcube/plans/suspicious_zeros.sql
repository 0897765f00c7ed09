WITH long_rows AS (
    SELECT title_uid, views
    FROM title_master UNPIVOT INCLUDE NULLS (views FOR cell IN (COLUMNS('^views_')))
)
SELECT title_uid,
       count(*) FILTER (WHERE views = 0) AS zeros,
       count(*) FILTER (WHERE views IS NULL) AS nulls,
       count(*) FILTER (WHERE views > 0) AS positives,
       count(*) FILTER (WHERE views < 0) AS negatives
FROM long_rows
GROUP BY title_uid
