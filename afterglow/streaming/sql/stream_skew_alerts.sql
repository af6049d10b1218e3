WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/stage_events.sql
,
-- include: sources/sql/task_events.sql
SELECT file_path, stage_id, attempt_id::INT AS attempt_id, len(times) AS task_count,
    times[task_count // 2 + 1] AS p50_ms, times[-1] AS max_ms, max_ms / p50_ms AS skew_factor
FROM (
    SELECT file_path, stage_id, attempt_id, list(duration_ms ORDER BY duration_ms) AS times
    FROM completions c JOIN task_events t USING (file_path, stage_id, attempt_id)
    WHERE c.previous IS NULL AND t.line_no < c.line_no AND finish_time > launch_time
    GROUP BY ALL
)
WHERE max_ms > 5 * p50_ms
