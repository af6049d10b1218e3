SELECT DISTINCT dt, cluster_name, config_key, app_id, config_value
FROM spark_configs
WHERE config_key IN ('spark.sql.shuffle.partitions', 'spark.sql.sources.partitionOverwriteMode')
