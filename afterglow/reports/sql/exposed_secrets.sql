SELECT cluster_name, config_key, count(*) AS stored_rows, count(DISTINCT config_value) AS distinct_values,
    min(dt) AS first_dt, max(dt) AS last_dt
FROM spark_configs
WHERE regexp_matches(lower(config_key), 'password|secret|token|credential|key')
    AND config_value NOT IN ('***redacted***', '')
GROUP BY cluster_name, config_key
