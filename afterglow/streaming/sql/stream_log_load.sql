SELECT cluster_name, strftime(modification_time, '%Y-%m-%d') AS dt,
    if(io_error IS NULL, 'SUCCESS', 'FAILED') AS status, count(*) AS file_count
FROM log_files
WHERE NOT ends_with(file_path, '.inprogress')
GROUP BY ALL
