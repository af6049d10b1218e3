WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/task_events.sql
SELECT floor(finish_time / 600000)::BIGINT * 600000 AS window_start, coalesce(host, 'unknown') AS host,
    count(*) AS task_count, count(*) FILTER (failed) AS failed_count, sum(duration_ms)::BIGINT AS task_ms
FROM task_events
WHERE finish_time IS NOT NULL
GROUP BY ALL
