SELECT dt, cluster_name, app_id, app_name, a.duration_ms AS app_duration_ms,
    count(DISTINCT execution_id) AS sql_execution_count, count(*) FILTER (s.status = 'FAILED') AS failed_sql_count,
    a.duration_ms / 60000 AS app_duration_minutes
FROM spark_applications a JOIN spark_sql_executions s USING (cluster_name, dt, app_id)
GROUP BY ALL
HAVING sql_execution_count > 10
