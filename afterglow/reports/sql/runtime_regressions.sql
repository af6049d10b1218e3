WITH
-- include: reports/sql/newest_rows.sql
SELECT cluster_name, dt, app_id, app_name, duration_ms, (count(*) OVER recent)::INT AS baseline_runs,
    median(duration_ms) OVER recent AS baseline_ms, duration_ms / baseline_ms AS slowdown
FROM newest_apps
WHERE status = 'FINISHED' AND duration_ms > 0 AND app_name IS NOT NULL AND start_time IS NOT NULL
WINDOW recent AS (
    PARTITION BY cluster_name, app_name ORDER BY start_time, dt, app_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_runs >= 5 AND duration_ms > 2 * baseline_ms
