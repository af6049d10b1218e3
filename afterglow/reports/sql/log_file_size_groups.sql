SELECT cluster_name, strftime(modification_time, '%Y-%m-%d') AS dt,
    if(length > 52428800, 'large', 'small') AS size_class,
    count(*) AS file_count, sum(length)::BIGINT AS total_bytes, max(length) AS max_bytes
FROM log_files
GROUP BY ALL
