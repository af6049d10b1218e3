WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/task_events.sql
SELECT cluster_name, dt, app_id, task_id, stage_id, executor_id, host, launch_time, finish_time,
    duration_ms, status, input_bytes, output_bytes, shuffle_read_bytes, shuffle_write_bytes, gc_time
FROM logs JOIN task_events USING (file_path)
WHERE task_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY cluster_name, dt, app_id, task_id ORDER BY file_path DESC, line_no DESC)
