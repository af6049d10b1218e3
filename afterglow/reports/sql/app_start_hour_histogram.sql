SELECT dt, cluster_name, hour(epoch_ms(start_time))::INT AS start_hour, count(*) AS app_count
FROM spark_applications
GROUP BY ALL
