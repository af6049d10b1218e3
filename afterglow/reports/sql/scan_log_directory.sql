WITH considered AS (
    SELECT strftime(day, '%Y-%m-%d') AS dt, file_path, cluster_name, modification_time::DATE = day AS modified,
        event_log_dir || '/' || replace(replace(replace(coalesce(date_dir_format, 'yyyy-MM-dd'),
            'yyyy', dt[1:4]), 'MM', dt[6:7]), 'dd', dt[9:10]) AS folder,
        coalesce(use_date_subdir, false) AND regexp_replace(file_path, '/[^/]*$', '') = folder AS in_folder
    FROM log_files JOIN log_clusters USING (cluster_name),
        (SELECT DISTINCT modification_time::DATE AS day FROM log_files)
    WHERE starts_with(file_path, event_log_dir || '/') AND NOT ends_with(file_path, '.inprogress')
)
SELECT dt, file_path, cluster_name, if(in_folder, 'folder', 'mtime') AS picked_by
FROM considered
QUALIFY if(bool_or(in_folder) OVER (PARTITION BY cluster_name, dt), in_folder, modified)
