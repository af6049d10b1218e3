WITH
-- include: plans/sql/stored_rows.sql
, names AS (
    SELECT 'spark_' || unnest(['applications', 'jobs', 'stages', 'executors', 'parser_status']) AS table_name
), days AS (
    SELECT DISTINCT dt FROM stored_rows JOIN names USING (table_name)
)
SELECT dt, table_name,
    (SELECT count(*) FROM stored_rows s WHERE s.dt = days.dt AND s.table_name = names.table_name) AS cnt
FROM days, names
