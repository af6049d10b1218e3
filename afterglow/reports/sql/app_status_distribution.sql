SELECT DISTINCT dt, cluster_name, status, count(*) OVER (PARTITION BY dt, cluster_name, status) AS cnt,
    count(*) OVER (PARTITION BY dt, cluster_name) AS day_total
FROM spark_applications
