-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/sql_events.sql
,
-- include: sources/sql/properties.sql
, loaded_keys AS (
    SELECT DISTINCT cluster_name, dt, app_id, table_name, id
    FROM logs JOIN (
        SELECT file_path, 'spark_applications' AS table_name, '' AS id FROM logs
        UNION ALL
        SELECT file_path, 'spark_jobs', n['Job ID']::VARCHAR
        FROM typed_events WHERE kind = 'SparkListenerJobStart'
        UNION ALL
        SELECT file_path, 'spark_stages', n['Stage Info.Stage ID']::VARCHAR
        FROM typed_events WHERE kind = 'SparkListenerStageCompleted'
        UNION ALL
        SELECT file_path, 'spark_executors', s['Executor ID']
        FROM typed_events WHERE kind = 'SparkListenerExecutorAdded'
        UNION ALL
        SELECT file_path, 'spark_sql_executions', execution_id::VARCHAR FROM openings
        UNION ALL
        SELECT file_path, 'spark_configs', config_key FROM kept_spark_properties
    ) USING (file_path)
    WHERE id IS NOT NULL
)
