WITH
-- include: plans/sql/loaded_keys.sql
, outcomes AS (
    SELECT cluster_name, dt, count(*) AS total_files, count(*) - count(io_error) AS success_files,
        count(io_error) AS failed_files, 100 * success_files / total_files AS success_pct,
        10 * failed_files > total_files AS run_failed
    FROM finished_files
    GROUP BY cluster_name, dt
)
SELECT outcomes.*,
    count(*) FILTER (table_name = 'spark_applications') AS app_rows,
    count(*) FILTER (table_name = 'spark_jobs') AS job_rows,
    count(*) FILTER (table_name = 'spark_stages') AS stage_rows,
    count(*) FILTER (table_name = 'spark_executors') AS executor_rows,
    count(*) FILTER (table_name = 'spark_sql_executions') AS sql_rows,
    count(*) FILTER (table_name = 'spark_configs') AS config_rows
FROM outcomes LEFT JOIN loaded_keys USING (cluster_name, dt)
GROUP BY ALL
