SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name ORDER BY skew_factor DESC, app_id, stage_id, app_name,
        stage_name, task_duration_p50, task_duration_p95, task_duration_max, s.duration_ms)::INT AS rank_no,
    app_id, stage_id, app_name, stage_name, skew_factor, task_duration_p50, task_duration_p95,
    task_duration_max, round(s.duration_ms / 10) / 100 AS stage_duration_sec
FROM spark_stages s JOIN spark_applications USING (cluster_name, dt, app_id)
WHERE skew_factor > 5
QUALIFY rank_no <= 50
