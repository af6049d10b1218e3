SELECT cluster_name, dt, file_path, count(DISTINCT process_time) AS attempts,
    max(process_time) AS last_failed_time, first(error_msg ORDER BY process_time DESC, error_msg DESC) AS error_msg
FROM spark_parser_status
    ANTI JOIN (FROM spark_parser_status WHERE status = 'SUCCESS') USING (cluster_name, dt, file_path)
WHERE status = 'FAILED'
GROUP BY ALL
