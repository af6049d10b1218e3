SELECT dt, cluster_name, count(*) AS total_apps, count(*) FILTER (status = 'FINISHED') AS finished,
    count(*) FILTER (status = 'FAILED') AS failed, round(10000 * failed / total_apps) / 100 AS failure_rate
FROM spark_applications
WHERE dt >= '2026-02-08'
GROUP BY dt, cluster_name
