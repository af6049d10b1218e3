SELECT file_path, cluster_name,
    try_cast(regexp_extract(file_path, '(^|/)application_([0-9]{13})_[^/]*$', 2) AS BIGINT) AS name_time,
    strftime(modification_time, '%Y-%m-%d') AS modified_day, modified_day = '2026-03-09' AS same_day
FROM log_files
WHERE epoch_ms(name_time)::DATE = DATE '2026-03-09' AND NOT ends_with(file_path, '.inprogress')
