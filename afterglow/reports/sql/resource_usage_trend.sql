SELECT dt, cluster_name, sum(duration_ms) / 3600000 AS total_runtime_hours,
    avg(executor_count) AS avg_executors, avg(total_cores) AS avg_cores
FROM spark_applications
WHERE dt >= '2026-03-03'
GROUP BY ALL
