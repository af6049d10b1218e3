SELECT dt, cluster_name, app_user, count(DISTINCT app_id) AS app_count, avg(executor_count) AS avg_executors,
    avg(total_cores) AS avg_cores, sum(duration_ms) / 3600000 AS total_runtime_hours
FROM spark_applications
GROUP BY ALL
