SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name
        ORDER BY duration_ms DESC, app_id, execution_id, substr(sql_text, 1, 100), status)::INT AS rank_no,
    app_id, execution_id, substr(sql_text, 1, 100) AS sql_preview, duration_ms / 60000 AS duration_minutes, status
FROM spark_sql_executions
QUALIFY rank_no <= 20
