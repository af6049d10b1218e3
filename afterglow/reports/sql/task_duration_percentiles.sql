WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/task_events.sql
SELECT file_path, len(times) AS task_count, times[(task_count - 1) * 50 // 100 + 1] AS p50_ms,
    times[(task_count - 1) * 75 // 100 + 1] AS p75_ms, times[(task_count - 1) * 95 // 100 + 1] AS p95_ms,
    times[-1] AS max_ms
FROM (
    SELECT file_path, list(duration_ms ORDER BY duration_ms) AS times
    FROM task_events
    WHERE finish_time - launch_time IS NOT NULL
    GROUP BY ALL
)
