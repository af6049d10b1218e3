WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/properties.sql
SELECT cluster_name, dt, app_id, config_key,
    CASE WHEN is_secret THEN '***redacted***'
        WHEN length(raw_value) > 1024 THEN substr(raw_value, 1, 1024) || '...(truncated)'
        ELSE coalesce(raw_value, 'None') END AS config_value,
    'spark' AS config_category
FROM logs JOIN kept_spark_properties USING (file_path)
QUALIFY 1 = row_number() OVER (
    PARTITION BY cluster_name, dt, app_id, config_key ORDER BY file_path DESC, line_no DESC)
