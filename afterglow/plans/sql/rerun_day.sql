WITH
-- include: plans/sql/loaded_keys.sql
,
-- include: plans/sql/stored_rows.sql
SELECT table_name, dt, count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after
FROM (
    SELECT table_name, dt, true AS was_there, dt <> '2026-03-08' AS is_there FROM stored_rows
    UNION ALL SELECT table_name, dt, false, true FROM loaded_keys WHERE dt = '2026-03-08'
    UNION ALL SELECT 'spark_parser_status', dt, false, true FROM finished_files WHERE dt = '2026-03-08'
)
GROUP BY ALL
