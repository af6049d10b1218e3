SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name
        ORDER BY duration_ms DESC, app_id, app_name, app_user, status)::INT AS rank_no,
    app_id, app_name, app_user, round(duration_ms / 600) / 100 AS duration_min, status
FROM spark_applications
QUALIFY rank_no <= 20
