SELECT file_path, cluster_name, strftime(modification_time, '%Y-%m-%d') AS dt,
    substr(io_error, 1, 500) AS error_msg,
    (SELECT count(*) FROM log_lines l WHERE l.file_path = f.file_path) AS saved_lines,
    count(*) OVER same_day AS day_files, count(io_error) OVER same_day AS day_failed_files,
    day_failed_files > 1000 OR 10 * day_failed_files > day_files AS over_limit
FROM log_files f
WHERE NOT ends_with(file_path, '.inprogress')
WINDOW same_day AS (PARTITION BY cluster_name, modification_time::DATE)
QUALIFY io_error IS NOT NULL
