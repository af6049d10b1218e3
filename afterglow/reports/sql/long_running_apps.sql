SELECT dt, cluster_name, app_id, app_name, app_user, duration_ms, duration_ms / 60000 AS duration_minutes,
    status, executor_count, total_cores
FROM spark_applications
WHERE duration_ms > 3600000
