SELECT cluster_name, app_id, dt, count(*) AS cnt FROM spark_applications GROUP BY ALL HAVING cnt > 1
