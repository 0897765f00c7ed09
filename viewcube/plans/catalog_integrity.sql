WITH cols AS (
    SELECT column_name FROM information_schema.columns WHERE table_name = 'title_master'
),
required(column_name) AS (
    VALUES ('title_uid'), ('imdb_id'), ('title'), ('title_type')
),
shape AS (
    SELECT count(*) AS rows, count(DISTINCT title_uid) + max(CASE WHEN title_uid IS NULL THEN 1 ELSE 0 END) AS uids
    FROM title_master
)
SELECT s.rows,
       (SELECT count(*) FROM cols)::INTEGER AS columns,
       (SELECT count(*) FROM cols WHERE starts_with(column_name, 'views_'))::INTEGER AS views_columns,
       s.rows - coalesce(s.uids, 0) AS duplicate_uids,
       coalesce((SELECT list(r.column_name ORDER BY r.column_name) FROM required r
                 WHERE r.column_name NOT IN (SELECT column_name FROM cols)), []::VARCHAR[]) AS missing_columns,
       (SELECT count(*) FROM required r WHERE r.column_name NOT IN (SELECT column_name FROM cols)) = 0
           AND s.rows - coalesce(s.uids, 0) = 0 AS passed
FROM shape s
