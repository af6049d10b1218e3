WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/job_events.sql
SELECT cluster_name, dt, app_id, b.job_id, b.n['Submission Time'] AS submission_time,
    e.n['Completion Time'] AS completion_time,
    greatest(coalesce(completion_time - submission_time, 0), 0) AS duration_ms,
    CASE e.failed WHEN true THEN 'FAILED' WHEN false THEN 'SUCCEEDED' ELSE 'RUNNING' END AS status,
    coalesce(json_array_length(b.body, '/Stage IDs'), 0)::INT AS stage_count
FROM logs JOIN job_starts b USING (file_path)
    LEFT JOIN job_ends e ON e.file_path = b.file_path AND e.job_id = b.job_id AND e.line_no > b.line_no
QUALIFY 1 = row_number() OVER (
    PARTITION BY cluster_name, dt, app_id, b.job_id ORDER BY b.file_path DESC, b.line_no DESC, e.line_no DESC)
