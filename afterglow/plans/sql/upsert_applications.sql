WITH fresh AS (
-- include: plans/sql/load_applications.sql
)
SELECT cluster_name, dt, app_id, app_name, app_user, start_time, end_time, merge_action
FROM (
    SELECT *, 'updated' AS merge_action FROM fresh SEMI JOIN spark_applications USING (cluster_name, dt, app_id)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS merge_action FROM fresh ANTI JOIN spark_applications USING (cluster_name, dt, app_id)
    UNION ALL BY NAME
    SELECT *, 'kept' AS merge_action FROM spark_applications ANTI JOIN fresh USING (cluster_name, dt, app_id)
)
