WITH
-- include: reports/sql/newest_rows.sql
, runs AS (
    SELECT *, status = 'FAILED' AS failed, row_number() OVER series AS place,
        count(*) FILTER (status = 'FINISHED') OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS era
    FROM newest_apps
    WHERE status IN ('FINISHED', 'FAILED') AND app_name IS NOT NULL AND start_time IS NOT NULL
    WINDOW series AS (PARTITION BY cluster_name, app_name ORDER BY start_time, dt, app_id)
)
SELECT cluster_name, app_name, arg_max(dt, place) FILTER (failed) AS dt,
    arg_min(app_id, place) FILTER (failed) AS first_app_id, arg_max(app_id, place) FILTER (failed) AS last_app_id,
    count(*) FILTER (failed) AS failures, min(start_time) FILTER (failed) AS failing_since,
    max(start_time) FILTER (NOT failed) AS recovered_at
FROM runs
GROUP BY cluster_name, app_name, era
HAVING failures >= 2
