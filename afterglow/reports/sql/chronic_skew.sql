WITH
-- include: reports/sql/newest_rows.sql
SELECT cluster_name, app_name, stage_name, count(DISTINCT (dt, app_id)) AS measured_runs,
    count(DISTINCT (dt, app_id)) FILTER (skew_factor > 5) AS skewed_runs, max(skew_factor) AS max_skew_factor,
    (sum(greatest(task_duration_max - task_duration_p50, 0)) FILTER (skew_factor > 5))::BIGINT AS waiting_ms
FROM newest_stages JOIN newest_apps USING (cluster_name, dt, app_id)
WHERE skew_factor > 0 AND stage_name IS NOT NULL AND app_name IS NOT NULL
GROUP BY cluster_name, app_name, stage_name
HAVING skewed_runs >= 2
