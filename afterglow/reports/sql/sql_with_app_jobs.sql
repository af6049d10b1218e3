SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name ORDER BY start_time DESC, app_id, execution_id, job_id,
        substr(sql_text, 1, 80), job_ids, s.duration_ms, j.duration_ms, j.status)::INT AS rank_no,
    app_id, execution_id, job_id, substr(sql_text, 1, 80) AS sql_preview, job_ids,
    s.duration_ms / 1000 AS sql_duration_sec, j.duration_ms / 1000 AS job_duration_sec, j.status AS job_status
FROM spark_sql_executions s LEFT JOIN spark_jobs j USING (cluster_name, dt, app_id)
QUALIFY rank_no <= 50
