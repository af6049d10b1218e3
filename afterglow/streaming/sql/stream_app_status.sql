WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/job_events.sql
SELECT file_path,
    coalesce(last(s['App ID'] ORDER BY line_no) FILTER (kind = 'SparkListenerApplicationStart'), 'unknown') AS app_id,
    CASE WHEN max(failures) > 0 THEN 'FAILED' WHEN bool_or(kind = 'SparkListenerApplicationEnd') THEN 'FINISHED'
        ELSE 'RUNNING' END AS status,
    count(DISTINCT n['Job ID']) FILTER (kind = 'SparkListenerJobStart') AS jobs_started,
    coalesce(max(failures), 0) AS jobs_failed, max(line_no) AS last_line_no
FROM typed_events LEFT JOIN (SELECT file_path, count(*) AS failures FROM failed_jobs GROUP BY ALL) USING (file_path)
GROUP BY file_path
