SELECT dt, cluster_name, app_id, count(*) AS total_sql_executions,
    count(*) FILTER (status = 'SUCCEEDED') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
    avg(duration_ms) / 1000 AS avg_duration_sec, max(duration_ms) / 1000 AS max_duration_sec
FROM spark_sql_executions
GROUP BY ALL
