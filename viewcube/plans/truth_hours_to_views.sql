WITH truth AS (
    SELECT title_uid, hours_viewed
    FROM reported_hours
    QUALIFY row_number() OVER (PARTITION BY title_uid
                               ORDER BY source_priority ASC, report_date DESC, hours_viewed DESC NULLS LAST) = 1
),
rt AS (SELECT title_uid, max(runtime_minutes)::DOUBLE AS runtime_minutes FROM title_master GROUP BY title_uid)
SELECT t.title_uid, t.hours_viewed, rt.runtime_minutes,
       CASE WHEN t.hours_viewed IS NULL THEN NULL
            WHEN rt.runtime_minutes IS NULL OR rt.runtime_minutes <= 0 THEN 0.0::DOUBLE
            ELSE t.hours_viewed / (rt.runtime_minutes / 60.0::DOUBLE) END AS views
FROM truth t LEFT JOIN rt USING (title_uid)
