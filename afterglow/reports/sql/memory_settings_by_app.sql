SELECT dt, cluster_name, app_id,
    max(config_value) FILTER (config_key = 'spark.executor.memory') AS executor_memory,
    max(config_value) FILTER (config_key = 'spark.driver.memory') AS driver_memory
FROM spark_configs
GROUP BY ALL
HAVING coalesce(executor_memory, driver_memory) IS NOT NULL
