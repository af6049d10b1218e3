WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/task_events.sql
, timed AS (
    SELECT file_path, line_no, kind, s['Executor ID'] AS executor_id, n['Executor Info.Total Cores'] AS cores,
        if(kind = 'SparkListenerTaskEnd', n['Task Info.Finish Time'], n['Timestamp']) AS instant
    FROM typed_events
    WHERE instant IS NOT NULL AND kind IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved',
        'SparkListenerApplicationEnd', 'SparkListenerTaskEnd')
), ends AS (
    SELECT file_path,
        coalesce(arg_max(instant, line_no) FILTER (kind = 'SparkListenerApplicationEnd'), max(instant)) AS end_time
    FROM timed
    GROUP BY file_path
), intervals AS (
    SELECT file_path, executor_id, instant AS since,
        coalesce(lead(instant) OVER (PARTITION BY file_path, executor_id ORDER BY line_no), end_time) AS until,
        cores, 0 AS tasks
    FROM timed JOIN ends USING (file_path)
    WHERE kind LIKE 'SparkListenerExecutor%' AND executor_id IS NOT NULL
    QUALIFY kind = 'SparkListenerExecutorAdded' AND cores > 0 AND until > since
    UNION ALL
    SELECT file_path, coalesce(executor_id, ''), launch_time, finish_time, 0, 1 FROM task_events WHERE duration_ms > 0
), stretches AS (
    SELECT *, lead(instant) OVER (PARTITION BY file_path, executor_id ORDER BY instant) - instant AS ms
    FROM (SELECT DISTINCT file_path, executor_id, unnest([since, until]) AS instant FROM intervals)
), levels AS (
    SELECT file_path, executor_id, instant, ms, sum(cores) AS cores, sum(tasks) AS tasks
    FROM stretches JOIN intervals USING (file_path, executor_id)
    WHERE instant >= since AND instant < until
    GROUP BY ALL
), per_executor AS (
    SELECT file_path, sum(ms * cores) AS held, sum(ms * least(cores, tasks)) AS busy, sum(ms * tasks) AS logged
    FROM levels
    GROUP BY file_path, executor_id
)
SELECT file_path, count(*) FILTER (held > 0) AS executor_count, count(*) FILTER (held > 0 AND busy = 0) AS unused_executors,
    sum(held)::BIGINT AS core_ms, sum(busy)::BIGINT AS task_ms, sum(logged - busy)::BIGINT AS unplaced_task_ms,
    task_ms / nullif(core_ms, 0) AS utilization
FROM per_executor
GROUP BY file_path
