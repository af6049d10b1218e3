WITH
-- include: reports/sql/newest_rows.sql
SELECT dt, cluster_name, app_user, count(*) AS executor_count, count(*) - count(held_ms) AS open_executors,
    sum(greatest(held_ms, 0) * coalesce(total_cores, 0)) / 3600000 AS core_hours,
    sum(greatest(held_ms, 0) * coalesce(max_memory_mb, 0)) / 3600000 / 1024 AS memory_gb_hours
FROM (
    SELECT e.*, app_user, coalesce(remove_time, end_time) - add_time AS held_ms
    FROM newest_executors e LEFT JOIN newest_apps USING (cluster_name, dt, app_id)
)
GROUP BY ALL
