newest_apps AS (
-- include: plans/sql/dedup_application_partitions.sql
), newest_executors AS (
    SELECT *
    FROM spark_executors
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cluster_name, dt, app_id, executor_id
        ORDER BY create_time DESC, host DESC, add_time DESC, remove_time DESC, total_cores DESC, max_memory_mb DESC)
), newest_configs AS (
    SELECT *
    FROM spark_configs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cluster_name, dt, app_id, config_key ORDER BY create_time DESC, config_value DESC)
), newest_jobs AS (
    SELECT *
    FROM spark_jobs
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cluster_name, dt, app_id, job_id
        ORDER BY create_time DESC, submission_time DESC, completion_time DESC)
), newest_stages AS (
    SELECT *
    FROM spark_stages
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cluster_name, dt, app_id, stage_id
        ORDER BY create_time DESC, stage_name DESC, task_duration_p50 DESC, task_duration_max DESC, skew_factor DESC)
)
