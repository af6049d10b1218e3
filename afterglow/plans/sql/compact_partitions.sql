SELECT table_name, dt, count(*) AS rows_before, count(DISTINCT (cluster_name, app_id, id)) AS rows_after,
    greatest(1, least(rows_after // 100000, max(max_files)))::INT AS file_count
FROM (
    SELECT 'spark_applications' AS table_name, 40 AS max_files, dt, cluster_name, app_id, '' AS id
    FROM spark_applications
    UNION ALL SELECT 'spark_jobs', 40, dt, cluster_name, app_id, job_id::VARCHAR FROM spark_jobs
    UNION ALL SELECT 'spark_stages', 40, dt, cluster_name, app_id, stage_id::VARCHAR FROM spark_stages
    UNION ALL SELECT 'spark_executors', 20, dt, cluster_name, app_id, executor_id FROM spark_executors
    UNION ALL SELECT 'spark_configs', 20, dt, cluster_name, app_id, config_key FROM spark_configs
    UNION ALL SELECT 'spark_sql_executions', 20, dt, cluster_name, app_id, execution_id::VARCHAR
    FROM spark_sql_executions
)
GROUP BY table_name, dt
