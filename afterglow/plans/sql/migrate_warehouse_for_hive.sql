WITH stored AS (
    SELECT 'spark_applications' AS table_name, dt, epoch_us(create_time) AS written, to_json(t) AS body FROM spark_applications t
    UNION ALL
    SELECT 'spark_jobs' AS table_name, dt, epoch_us(create_time) AS written, to_json(t) AS body FROM spark_jobs t
    UNION ALL
    SELECT 'spark_stages' AS table_name, dt, epoch_us(create_time) AS written, to_json(t) AS body FROM spark_stages t
    UNION ALL
    SELECT 'spark_executors' AS table_name, dt, epoch_us(create_time) AS written, to_json(t) AS body FROM spark_executors t
    UNION ALL
    SELECT 'spark_sql_executions' AS table_name, dt, epoch_us(create_time) AS written, to_json(t) AS body FROM spark_sql_executions t
    UNION ALL
    SELECT 'spark_configs' AS table_name, dt, epoch_us(create_time) AS written, to_json(t) AS body FROM spark_configs t
    UNION ALL
    SELECT 'spark_parser_status' AS table_name, dt, epoch_us(process_time) AS written, to_json(t) AS body FROM spark_parser_status t
), declared AS (
    SELECT table_name, string_agg(column_name || ' ' || replace(replace(data_type, 'VARCHAR', 'STRING'), 'INTEGER', 'INT'),
        ', ' ORDER BY ordinal_position) AS hive_columns
    FROM information_schema.columns
    WHERE column_name <> 'dt'
    GROUP BY table_name
)
SELECT table_name, dt, hive_columns, count(*) AS row_count,
    sum(len([kind FOR kind IN json_type(body, '$.*') IF kind = 'NULL']))::BIGINT AS null_count,
    min(written) AS first_written_us, max(written) AS last_written_us
FROM stored JOIN declared USING (table_name)
GROUP BY ALL
