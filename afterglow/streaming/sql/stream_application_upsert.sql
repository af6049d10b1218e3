SELECT cluster_name, dt, app_id, app_name, app_user, status, start_time, end_time, duration_ms, create_time
FROM (
-- include: plans/sql/dedup_application_partitions.sql
)
