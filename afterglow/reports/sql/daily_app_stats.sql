SELECT dt, cluster_name, count(*) AS total_apps, count(*) FILTER (status = 'FINISHED') AS finished_apps,
    count(*) FILTER (status = 'FAILED') AS failed_apps, count(*) FILTER (status = 'KILLED') AS killed_apps,
    avg(duration_ms) AS avg_duration_ms, quantile_cont(duration_ms, 0.5) AS p50_duration_ms,
    quantile_cont(duration_ms, 0.95) AS p95_duration_ms, max(duration_ms) AS max_duration_ms
FROM spark_applications
GROUP BY ALL
