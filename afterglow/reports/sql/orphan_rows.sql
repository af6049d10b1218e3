SELECT dt, cluster_name, table_name, count(DISTINCT app_id) AS missing_apps, count(*) AS orphan_rows
FROM (
    SELECT cluster_name, dt, app_id, 'spark_jobs' AS table_name FROM spark_jobs
    UNION ALL SELECT cluster_name, dt, app_id, 'spark_stages' FROM spark_stages
    UNION ALL SELECT cluster_name, dt, app_id, 'spark_executors' FROM spark_executors
    UNION ALL SELECT cluster_name, dt, app_id, 'spark_sql_executions' FROM spark_sql_executions
    UNION ALL SELECT cluster_name, dt, app_id, 'spark_configs' FROM spark_configs
) ANTI JOIN spark_applications USING (cluster_name, dt, app_id)
GROUP BY dt, cluster_name, table_name
