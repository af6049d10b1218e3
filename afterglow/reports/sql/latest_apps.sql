SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name ORDER BY start_time DESC, app_id, app_name, app_user,
        status, duration_sec, executor_count, total_cores)::INT AS rank_no,
    app_id, start_time, app_name, app_user, status, duration_sec, executor_count, total_cores
FROM (SELECT *, round(duration_ms / 10) / 100 AS duration_sec FROM spark_applications)
QUALIFY rank_no <= 10
