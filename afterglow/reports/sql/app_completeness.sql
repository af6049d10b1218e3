SELECT dt, cluster_name, count(*) AS total, total - count(app_id) AS null_app_id,
    total - count(app_name) AS null_app_name, total - count(start_time) AS null_start_time,
    total - count(end_time) AS null_end_time, count(*) FILTER (duration_ms < 0) AS negative_duration
FROM spark_applications
GROUP BY dt, cluster_name
