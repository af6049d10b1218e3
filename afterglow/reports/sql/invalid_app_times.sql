SELECT dt, cluster_name, app_id, start_time, end_time, duration_ms,
    count(*) OVER (PARTITION BY dt, cluster_name) AS day_invalid_count
FROM spark_applications
WHERE start_time > end_time OR duration_ms < 0
