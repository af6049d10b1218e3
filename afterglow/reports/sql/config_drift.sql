WITH
-- include: reports/sql/newest_rows.sql
, runs AS (
    SELECT cluster_name, dt, app_id, app_name,
        lag(dt) OVER series AS previous_dt, lag(app_id) OVER series AS previous_app_id
    FROM newest_apps SEMI JOIN spark_configs USING (cluster_name, dt, app_id)
    WHERE app_name IS NOT NULL AND start_time IS NOT NULL
    WINDOW series AS (PARTITION BY cluster_name, app_name ORDER BY start_time, dt, app_id)
    QUALIFY previous_app_id IS NOT NULL
), former AS (
    SELECT r.*, config_key, config_value AS old_value, true AS was_set
    FROM runs r JOIN newest_configs c
        ON c.cluster_name = r.cluster_name AND c.dt = r.previous_dt AND c.app_id = r.previous_app_id
), latter AS (
    SELECT r.*, config_key, config_value AS new_value, true AS is_set
    FROM runs r JOIN newest_configs USING (cluster_name, dt, app_id)
)
SELECT cluster_name, dt, app_id, config_key, app_name, previous_app_id,
    CASE WHEN was_set AND is_set THEN 'changed' WHEN is_set THEN 'added' ELSE 'removed' END AS change_type,
    old_value, new_value
FROM former FULL JOIN latter USING (cluster_name, dt, app_id, app_name, previous_app_id, config_key)
WHERE change_type <> 'changed' OR old_value IS DISTINCT FROM new_value
