SELECT dt, cluster_name, count(*) AS app_count FROM spark_applications WHERE dt >= '2026-03-03' GROUP BY ALL
