WITH stages AS (
    SELECT cluster_name, dt, app_id, stage_id, max(skew_factor) AS skew FROM spark_stages GROUP BY ALL
), settings AS (
    SELECT cluster_name, dt, app_id, max(lower(config_value)) AS adaptive
    FROM spark_configs
    WHERE config_key = 'spark.sql.adaptive.enabled'
    GROUP BY ALL
)
SELECT cluster_name, coalesce(adaptive, 'unset') AS setting, count(DISTINCT (dt, app_id)) AS app_count,
    count(*) AS stage_count, count(*) FILTER (skew > 5) AS skewed_count,
    skewed_count / stage_count AS skewed_share, avg(skew) AS avg_skew
FROM stages LEFT JOIN settings USING (cluster_name, dt, app_id)
WHERE skew > 0
GROUP BY cluster_name, setting
