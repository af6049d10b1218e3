-- include: sources/sql/log_events.sql
, finished_files AS (
    SELECT *, strftime(modification_time, '%Y-%m-%d') AS dt
    FROM log_files
    WHERE NOT ends_with(file_path, '.inprogress')
), app_starts AS (
    SELECT *
    FROM typed_events
    WHERE kind = 'SparkListenerApplicationStart'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path)
), logs AS (
    SELECT file_path, cluster_name, dt, coalesce(s['App ID'], 'unknown') AS app_id
    FROM finished_files LEFT JOIN app_starts USING (file_path)
    WHERE io_error IS NULL
)
