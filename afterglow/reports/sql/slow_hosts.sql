WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/task_events.sql
, compared AS (
    SELECT *, list_sort(list(duration_ms) OVER (PARTITION BY file_path, stage_id, attempt_id)) AS peers,
        duration_ms / peers[len(peers) // 2 + 1] AS slowdown
    FROM task_events
    WHERE stage_id IS NOT NULL AND host IS NOT NULL AND finish_time > launch_time
)
SELECT host, count(*) AS task_count, count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (slowdown > 5) AS straggler_count, avg(slowdown) AS avg_slowdown,
    count(DISTINCT file_path) AS log_count
FROM compared
GROUP BY host
