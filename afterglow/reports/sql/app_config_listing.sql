SELECT dt, cluster_name, app_id,
    row_number() OVER (PARTITION BY dt, cluster_name, app_id
        ORDER BY config_category NULLS FIRST, config_key, config_value NULLS FIRST)::INT AS list_no,
    config_category, config_key, config_value
FROM spark_configs
