WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/job_events.sql
, app_ends AS (
    SELECT file_path, true AS ended, last(n['Timestamp'] ORDER BY line_no) AS end_time
    FROM typed_events
    WHERE kind = 'SparkListenerApplicationEnd'
    GROUP BY file_path
), resources AS (
    SELECT file_path, count(*) AS executors, sum(n['Executor Info.Total Cores']) AS cores,
        sum(floor(n['Executor Info.Maximum Memory'] / 1048576)) AS memory_mb
    FROM (
        FROM typed_events
        WHERE kind = 'SparkListenerExecutorAdded' AND s['Executor ID'] IS NOT NULL
        QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, s['Executor ID'])
    )
    GROUP BY file_path
)
SELECT cluster_name, dt, app_id, coalesce(s['App Name'], 'unknown') AS app_name,
    coalesce(n['Timestamp'], 0) AS start_time, end_time,
    greatest(coalesce(end_time - n['Timestamp'], 0), 0) AS duration_ms,
    CASE WHEN file_path IN (SELECT file_path FROM failed_jobs) THEN 'FAILED'
        WHEN ended THEN 'FINISHED' ELSE 'RUNNING' END AS status,
    coalesce(s['User'], 'unknown') AS app_user, coalesce(s['Spark Version'], 'unknown') AS spark_version,
    coalesce(executors, 0)::INT AS executor_count, coalesce(cores, 0)::INT AS total_cores,
    coalesce(memory_mb, 0)::BIGINT AS total_memory_mb
FROM logs LEFT JOIN app_starts USING (file_path) LEFT JOIN app_ends USING (file_path)
    LEFT JOIN resources USING (file_path)
QUALIFY file_path = max(file_path) OVER (PARTITION BY cluster_name, dt, app_id)
