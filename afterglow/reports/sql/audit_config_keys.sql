WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/properties.sql
SELECT DISTINCT file_path, ['spark', 'system', 'java'][section] AS config_category, config_key,
    if(is_secret, '***redacted***', '') AS config_value
FROM properties
WHERE NOT regexp_matches(config_key, '^spark\.(authenticate|hadoop\.fs\.s3a|hadoop\.fs\.obs)\.')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no, section, place) <= 200
