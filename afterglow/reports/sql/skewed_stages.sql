SELECT dt, cluster_name, app_id, stage_id, stage_name, skew_factor, input_skew_factor, task_duration_max,
    task_duration_p50, num_tasks
FROM spark_stages
WHERE skew_factor > 5
