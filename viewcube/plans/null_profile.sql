WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR FROM title_master
),
cells AS (
    SELECT column_name, v
    FROM as_text UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       coalesce(count(*) FILTER (WHERE v IS NULL)::DOUBLE / nullif(count(*), 0), 0.0) AS null_rate,
       coalesce(count(*) FILTER (WHERE v IS NULL)::DOUBLE / nullif(count(*), 0), 0.0) > 0.5 AS flagged
FROM cells
GROUP BY column_name
