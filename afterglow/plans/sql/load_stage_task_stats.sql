WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/stage_events.sql
,
-- include: sources/sql/task_events.sql
, samples AS (
    SELECT c.file_path, c.stage_id, max(peak_memory) AS peak,
        list(spent ORDER BY spent) FILTER (spent > 0) AS times,
        list(input_bytes ORDER BY input_bytes) FILTER (input_bytes > 0) AS inputs
    FROM last_completions c
        LEFT JOIN (SELECT *, coalesce(finish_time, 0) - coalesce(launch_time, 0) AS spent FROM task_events) t
        ON t.file_path = c.file_path AND t.stage_id = c.stage_id AND t.attempt_id = c.attempt_id
            AND t.line_no < c.line_no AND t.line_no > coalesce(c.previous, -1)
    GROUP BY ALL
)
SELECT cluster_name, dt, app_id, stage_id,
    coalesce(times[len(times) * 50 // 100 + 1], 0) AS task_duration_p50,
    coalesce(times[len(times) * 75 // 100 + 1], 0) AS task_duration_p75,
    coalesce(times[len(times) * 95 // 100 + 1], 0) AS task_duration_p95,
    coalesce(times[-1], 0) AS task_duration_max,
    coalesce(round(100 * times[-1] / times[len(times) // 2 + 1]) / 100, 0) AS skew_factor,
    coalesce(round(100 * inputs[-1] / inputs[len(inputs) // 2 + 1]) / 100, 0) AS input_skew_factor,
    coalesce(peak, 0) AS peak_memory_max
FROM logs JOIN samples USING (file_path)
QUALIFY file_path = max(file_path) OVER (PARTITION BY cluster_name, dt, app_id, stage_id)
