WITH
-- include: plans/sql/readable_logs.sql
SELECT file_path, f.cluster_name, f.dt, f.dt AS process_date,
    if(io_error IS NULL, 'SUCCESS', 'FAILED') AS status, if(io_error IS NULL, 1, 0) AS record_count,
    0::BIGINT AS duration_ms, substr(io_error, 1, 500) AS error_msg, app_id
FROM finished_files f LEFT JOIN logs USING (file_path)
WHERE NOT EXISTS (
    FROM spark_parser_status p
    WHERE p.status = 'SUCCESS' AND p.file_path = f.file_path AND p.cluster_name = f.cluster_name AND p.dt = f.dt
)
