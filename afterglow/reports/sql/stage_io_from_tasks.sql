WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/task_events.sql
SELECT *, if(task_ms = 0, 0, (input_bytes + shuffle_read_bytes) / task_ms) AS read_bytes_per_ms,
    if(task_ms = 0, 0, gc_ms / task_ms) AS gc_share
FROM (
    SELECT file_path, stage_id, attempt_id::INT AS attempt_id, count(*) AS task_count,
        sum(duration_ms)::BIGINT AS task_ms, sum(input_bytes)::BIGINT AS input_bytes,
        sum(output_bytes)::BIGINT AS output_bytes, sum(shuffle_read_bytes)::BIGINT AS shuffle_read_bytes,
        sum(shuffle_write_bytes)::BIGINT AS shuffle_write_bytes, sum(gc_time)::BIGINT AS gc_ms
    FROM task_events
    WHERE stage_id IS NOT NULL
    GROUP BY ALL
)
