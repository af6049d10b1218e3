stored_rows AS (
    SELECT 'spark_applications' AS table_name, dt FROM spark_applications
    UNION ALL SELECT 'spark_jobs', dt FROM spark_jobs
    UNION ALL SELECT 'spark_stages', dt FROM spark_stages
    UNION ALL SELECT 'spark_executors', dt FROM spark_executors
    UNION ALL SELECT 'spark_sql_executions', dt FROM spark_sql_executions
    UNION ALL SELECT 'spark_configs', dt FROM spark_configs
    UNION ALL SELECT 'spark_parser_status', dt FROM spark_parser_status
)
