WITH
-- include: plans/sql/readable_logs.sql
, changes AS (
    SELECT *, s['Executor ID'] AS executor_id FROM typed_events WHERE executor_id IS NOT NULL
)
SELECT cluster_name, dt, app_id, a.executor_id, coalesce(a.s['Executor Info.Host'], 'unknown') AS host,
    a.n['Timestamp'] AS add_time, r.n['Timestamp'] AS remove_time,
    coalesce(a.n['Executor Info.Total Cores'], 0)::INT AS total_cores,
    coalesce(floor(a.n['Executor Info.Maximum Memory'] / 1048576), 0)::BIGINT AS max_memory_mb
FROM logs JOIN changes a USING (file_path)
    LEFT JOIN (FROM changes WHERE kind = 'SparkListenerExecutorRemoved') r
        ON r.file_path = a.file_path AND r.executor_id = a.executor_id AND r.line_no > a.line_no
WHERE a.kind = 'SparkListenerExecutorAdded'
QUALIFY 1 = row_number() OVER (
    PARTITION BY cluster_name, dt, app_id, a.executor_id
    ORDER BY a.file_path DESC, a.line_no DESC, r.line_no DESC)
