task_events AS (
    SELECT file_path, line_no,
        n['Stage ID'] AS stage_id,
        coalesce(n['Stage Attempt ID'], 0) AS attempt_id,
        n['Task Info.Task ID'] AS task_id,
        s['Task Info.Executor ID'] AS executor_id,
        s['Task Info.Host'] AS host,
        n['Task Info.Launch Time'] AS launch_time,
        n['Task Info.Finish Time'] AS finish_time,
        greatest(coalesce(finish_time - launch_time, 0), 0) AS duration_ms,
        s['Task End Reason.Reason'] AS end_reason,
        coalesce((body -> '/Task Info/Failed')::VARCHAR = 'true', false) AS failed,
        coalesce((body -> '/Task Info/Killed')::VARCHAR = 'true', false) AS killed,
        CASE WHEN killed OR end_reason = 'TaskKilled' THEN 'KILLED'
            WHEN failed OR end_reason <> 'Success' THEN 'FAILED' ELSE 'SUCCEEDED' END AS status,
        coalesce(n['Task Metrics.Input Metrics.Bytes Read'], 0) AS input_bytes,
        coalesce(n['Task Metrics.Output Metrics.Bytes Written'], 0) AS output_bytes,
        coalesce(n['Task Metrics.Shuffle Read Metrics.Remote Bytes Read'], 0)
            + coalesce(n['Task Metrics.Shuffle Read Metrics.Local Bytes Read'], 0) AS shuffle_read_bytes,
        coalesce(n['Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written'], 0) AS shuffle_write_bytes,
        coalesce(n['Task Metrics.JVM GC Time'], 0) AS gc_time,
        coalesce(n['Task Metrics.Peak Execution Memory'], 0) AS peak_memory
    FROM typed_events
    WHERE kind = 'SparkListenerTaskEnd'
)
