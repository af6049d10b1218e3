WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/task_events.sql
SELECT strftime(modification_time, '%Y-%m-%d') AS dt, cluster_name, status, coalesce(end_reason, 'unknown') AS reason,
    count(DISTINCT file_path) AS log_count, count(*) AS task_count, sum(duration_ms)::BIGINT AS wasted_ms
FROM task_events JOIN log_files USING (file_path)
WHERE status <> 'SUCCEEDED'
GROUP BY ALL
