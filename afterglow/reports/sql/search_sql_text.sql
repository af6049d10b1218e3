SELECT dt, cluster_name, app_id, execution_id, start_time, sql_text, duration_ms / 1000 AS duration_sec
FROM spark_sql_executions
WHERE sql_text LIKE '%INSERT%'
