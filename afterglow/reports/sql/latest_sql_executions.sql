SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name
        ORDER BY start_time DESC, app_id, execution_id, sql_text, status, duration_ms, end_time)::INT AS rank_no,
    app_id, execution_id, sql_text, status, duration_ms / 1000 AS duration_sec, start_time, end_time
FROM spark_sql_executions
QUALIFY rank_no <= 20
