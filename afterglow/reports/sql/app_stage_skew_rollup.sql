SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name ORDER BY max(skew_factor) DESC, app_id)::INT AS rank_no,
    app_id, count(DISTINCT stage_id) AS stage_count, sum(num_tasks)::BIGINT AS total_tasks,
    sum(num_failed_tasks)::BIGINT AS total_failed_tasks, avg(skew_factor) AS avg_skew_factor,
    max(skew_factor) AS max_skew_factor
FROM spark_stages
GROUP BY dt, cluster_name, app_id
HAVING max_skew_factor > 10
QUALIFY rank_no <= 20
