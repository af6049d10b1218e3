SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
    regexp_replace(file_name, '\.inprogress$', '') AS path_app_id,
    ends_with(file_name, '.inprogress') AS in_progress,
    starts_with(file_name, 'application_') AND file_name[-4:] NOT IN ('.tmp', '.swp') AS name_accepted,
    CASE WHEN starts_with(file_path, event_log_dir || '/')
        THEN len(string_split(file_path, '/')) - len(string_split(event_log_dir, '/')) - 1 END::INT AS folder_depth,
    name_accepted AND NOT in_progress AND coalesce(folder_depth <= 3, false) AS selected
FROM log_files LEFT JOIN log_clusters USING (cluster_name)
