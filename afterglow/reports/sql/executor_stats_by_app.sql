SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name ORDER BY count(DISTINCT executor_id) DESC, app_id)::INT AS rank_no,
    app_id, count(DISTINCT executor_id) AS executor_count, avg(total_cores) AS avg_cores_per_executor,
    avg(max_memory_mb) AS avg_memory_mb_per_executor
FROM spark_executors
GROUP BY dt, cluster_name, app_id
QUALIFY rank_no <= 20
