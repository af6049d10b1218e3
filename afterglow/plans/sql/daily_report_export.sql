SELECT dt, cluster_name, count(DISTINCT app_id) AS app_count,
    round(sum(duration_ms) / 36000) / 100 AS runtime_hours,
    round(100 * sum(executor_count) / count(executor_count)) / 100 AS avg_executors,
    count(*) FILTER (status = 'FINISHED') AS finished, count(*) FILTER (status = 'FAILED') AS failed,
    round(10000 * failed / count(*)) / 100 AS failure_pct
FROM spark_applications
WHERE dt >= '2026-03-03'
GROUP BY dt, cluster_name
