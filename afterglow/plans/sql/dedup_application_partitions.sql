SELECT cluster_name, dt, * EXCLUDE (cluster_name, dt)
FROM spark_applications
QUALIFY 1 = row_number() OVER (
    PARTITION BY cluster_name, dt, app_id
    ORDER BY create_time DESC, app_name DESC, start_time DESC, end_time DESC, duration_ms DESC,
        status DESC, app_user DESC, spark_version DESC, executor_count DESC, total_cores DESC,
        total_memory_mb DESC)
