SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name
        ORDER BY start_time DESC, app_id, app_name, app_user, status, duration_ms)::INT AS rank_no,
    app_id, start_time, app_name, app_user, status AS app_status, duration_ms / 60000 AS app_duration_minutes,
    (SELECT count(DISTINCT execution_id) FROM spark_sql_executions s
        WHERE s.dt = a.dt AND s.cluster_name = a.cluster_name AND s.app_id = a.app_id) AS sql_count,
    (SELECT count(DISTINCT config_key) FROM spark_configs c
        WHERE c.dt = a.dt AND c.cluster_name = a.cluster_name AND c.app_id = a.app_id) AS config_count
FROM (
    SELECT DISTINCT dt, cluster_name, app_id, start_time, app_name, app_user, status, duration_ms
    FROM spark_applications
) a
QUALIFY rank_no <= 20
