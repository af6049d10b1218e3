SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name
        ORDER BY duration_ms DESC, app_id, app_name, app_user, start_time, spark_version)::INT AS rank_no,
    app_id, app_name, app_user, start_time, round(duration_ms / 10) / 100 AS duration_sec, spark_version,
    rank_no <= 100 AS top_100
FROM spark_applications
WHERE status = 'FAILED'
