WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/sql_events.sql
, outcomes AS (
    SELECT file_path, execution_id, last(event_time ORDER BY line_no) AS end_time,
        last(problem ORDER BY line_no) IS NOT NULL AS failed,
        last(problem ORDER BY line_no) FILTER (problem IS NOT NULL) AS last_problem
    FROM (
        SELECT *, coalesce(
            s['error'], s['error.message'], s['error.Message'],
            s['Error'], s['Error.message'], s['Error.Message'],
            s['exception'], s['exception.message'], s['exception.Message'],
            s['Exception'], s['Exception.message'], s['Exception.Message']) AS problem
        FROM closings
    )
    GROUP BY ALL
)
SELECT cluster_name, dt, app_id, execution_id, statement AS sql_text, s['description'] AS description,
    CASE WHEN is_start THEN coalesce(s['physicalPlanDescription'], s['Physical Plan Description'], s['physicalPlan'])
        END AS physical_plan_description,
    if(is_start, coalesce(event_time, 0), 0) AS start_time, end_time,
    greatest(coalesce(end_time - nullif(start_time, 0), 0), 0) AS duration_ms,
    CASE failed WHEN true THEN 'FAILED' WHEN false THEN 'SUCCEEDED' ELSE 'RUNNING' END AS status,
    substr(last_problem, 1, 1000) AS error_message
FROM logs JOIN openings USING (file_path) LEFT JOIN outcomes USING (file_path, execution_id)
QUALIFY file_path = max(file_path) OVER (PARTITION BY cluster_name, dt, app_id, execution_id)
