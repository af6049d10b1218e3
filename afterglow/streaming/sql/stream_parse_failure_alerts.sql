SELECT cluster_name, dt, count(*) AS total_files, count(*) FILTER (status = 'SUCCESS') AS success_files,
    count(*) FILTER (status = 'FAILED') AS failed_files, failed_files / total_files AS failure_rate,
    20 * failed_files > total_files AS alert
FROM (
    FROM spark_parser_status
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cluster_name, dt, file_path
        ORDER BY process_time DESC, status = 'SUCCESS' DESC, status = 'FAILED' DESC)
)
GROUP BY cluster_name, dt
