SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name ORDER BY count(DISTINCT app_id) DESC, config_key)::INT AS rank_no,
    config_key, count(DISTINCT app_id) AS app_count, count(*) AS total_configs
FROM spark_configs
WHERE config_category = 'spark'
GROUP BY dt, cluster_name, config_key
QUALIFY rank_no <= 50
