SELECT title_uid, hours_viewed, source_priority
FROM reported_hours
QUALIFY row_number() OVER (PARTITION BY title_uid
                           ORDER BY source_priority ASC, report_date DESC, hours_viewed DESC NULLS LAST) = 1
