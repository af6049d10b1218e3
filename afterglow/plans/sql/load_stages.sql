WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/job_events.sql
,
-- include: sources/sql/stage_events.sql
, described AS (
    SELECT c.*, coalesce(b.n, c.n) AS opening_n, coalesce(b.s, c.s) AS opening_s
    FROM last_completions c LEFT JOIN (FROM stage_events WHERE kind = 'SparkListenerStageSubmitted') b
        ON b.file_path = c.file_path AND b.stage_id = c.stage_id AND b.attempt_id = c.attempt_id
            AND b.line_no < c.line_no AND b.line_no > coalesce(c.previous, -1)
    QUALIFY row_number() OVER (PARTITION BY c.file_path, c.stage_id ORDER BY b.line_no DESC) = 1
), owners AS (
    SELECT file_path, stage_id, arg_max(job_id, line_no) AS owner
    FROM (SELECT *, unnest(try_cast(body -> '/Stage IDs' AS BIGINT[])) AS stage_id FROM job_starts)
    GROUP BY ALL
)
SELECT cluster_name, dt, app_id, stage_id, coalesce(owner, -1) AS job_id,
    coalesce(opening_s['Stage Info.Stage Name'], 'Stage ' || stage_id) AS stage_name,
    opening_n['Stage Info.Submission Time'] AS submission_time,
    n['Stage Info.Completion Time'] AS completion_time,
    greatest(coalesce(completion_time - submission_time, 0), 0) AS duration_ms,
    if(s['Stage Info.Failure Reason'] IS NULL, 'SUCCEEDED', 'FAILED') AS status,
    coalesce(n['Stage Info.Task Metrics.Input Metrics.Bytes Read'], 0) AS input_bytes,
    coalesce(n['Stage Info.Task Metrics.Input Metrics.Records Read'], 0) AS input_records,
    coalesce(n['Stage Info.Task Metrics.Output Metrics.Bytes Written'], 0) AS output_bytes,
    coalesce(n['Stage Info.Task Metrics.Output Metrics.Records Written'], 0) AS output_records,
    coalesce(n['Stage Info.Task Metrics.Shuffle Read Metrics.Total Bytes Read'], 0) AS shuffle_read_bytes,
    coalesce(n['Stage Info.Task Metrics.Shuffle Read Metrics.Total Records Read'], 0) AS shuffle_read_records,
    coalesce(n['Stage Info.Task Metrics.Shuffle Write Metrics.Shuffle Bytes Written'], 0) AS shuffle_write_bytes,
    coalesce(n['Stage Info.Task Metrics.Shuffle Write Metrics.Shuffle Records Written'], 0) AS shuffle_write_records,
    coalesce(opening_n['Stage Info.Number of Tasks'], 0)::INT AS num_tasks,
    coalesce(n['Stage Info.Number of Failed Tasks'], 0)::INT AS num_failed_tasks
FROM logs JOIN described USING (file_path) LEFT JOIN owners USING (file_path, stage_id)
QUALIFY file_path = max(file_path) OVER (PARTITION BY cluster_name, dt, app_id, stage_id)
