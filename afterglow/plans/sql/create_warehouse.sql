WITH
-- include: plans/sql/stored_rows.sql
, contents AS (
    SELECT table_name AS object_name, dt FROM stored_rows
    UNION ALL SELECT 'spark_daily_app_stats', dt FROM spark_applications GROUP BY dt, cluster_name
    UNION ALL SELECT 'spark_skewed_stages', dt FROM spark_stages WHERE skew_factor > 5
    UNION ALL SELECT 'spark_long_running_apps', dt FROM spark_applications WHERE duration_ms > 3600000
), objects AS (
    SELECT 'table' AS object_type, 'spark_' || unnest([
        'applications', 'jobs', 'stages', 'executors', 'sql_executions', 'configs', 'parser_status',
        'diagnosis', 'tasks']) AS object_name
    UNION ALL
    SELECT 'view', 'spark_' || unnest(['daily_app_stats', 'skewed_stages', 'long_running_apps'])
)
SELECT object_name, object_type, count(dt) AS row_count, count(DISTINCT dt) AS day_count
FROM objects LEFT JOIN contents USING (object_name)
GROUP BY ALL
