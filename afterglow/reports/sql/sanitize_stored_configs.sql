SELECT cluster_name, dt, app_id, config_key,
    CASE WHEN regexp_matches(lower(config_key), 'password|secret|token|credential|key') THEN '***redacted***'
        WHEN length(config_value) > 512 THEN substr(config_value, 1, 512) || '...(truncated)'
        ELSE coalesce(config_value, 'None') END AS config_value,
    config_category
FROM spark_configs
WHERE coalesce(config_category, 'spark') NOT IN ('system', 'java') AND starts_with(config_key, 'spark.')
    AND NOT regexp_matches(config_key, '^spark\.(authenticate|hadoop\.fs\.s3a|hadoop\.fs\.obs)\.')
