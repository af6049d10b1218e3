SELECT dt, cluster_name, count(DISTINCT app_id) AS unique_apps, count(*) AS total_apps,
    count(*) FILTER (status = 'FINISHED') AS finished, count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'KILLED') AS killed
FROM spark_applications
GROUP BY ALL
