WITH executions AS (
    SELECT *, CASE WHEN json_valid(job_ids) THEN job_ids::JSON END AS ids, json_type(ids, '$[*]') AS types
    FROM spark_sql_executions
    QUALIFY row_number() OVER (PARTITION BY cluster_name, dt, app_id, execution_id ORDER BY create_time DESC,
        sql_text DESC NULLS LAST, description DESC NULLS LAST, physical_plan_description DESC NULLS LAST,
        start_time DESC NULLS LAST, end_time DESC NULLS LAST, duration_ms DESC NULLS LAST, job_ids DESC NULLS LAST) = 1
), links AS (
    SELECT cluster_name, dt, app_id, execution_id, unnest(if(len(types) > 0 AND list_has_all(['BIGINT', 'UBIGINT'], types),
        list_distinct(try_cast(ids AS BIGINT[])), [NULL])) AS job_id
    FROM executions
), stages AS (
    SELECT DISTINCT ON (cluster_name, dt, app_id, stage_id) *
    FROM spark_stages
    ORDER BY create_time DESC, COLUMNS(* EXCLUDE (create_time)) DESC NULLS LAST
)
SELECT cluster_name, dt, app_id, execution_id, count(stage_id) AS stage_count,
    coalesce(sum(duration_ms), 0)::BIGINT AS stage_ms, coalesce(sum(num_tasks), 0)::BIGINT AS task_count,
    coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes, coalesce(sum(output_bytes), 0)::BIGINT AS output_bytes,
    coalesce(sum(shuffle_read_bytes), 0)::BIGINT AS shuffle_read_bytes,
    coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes,
    max(skew_factor) FILTER (skew_factor > 0) AS max_skew_factor,
    first(stage_id ORDER BY skew_factor DESC, stage_id) FILTER (skew_factor > 0) AS max_skew_stage_id
FROM links LEFT JOIN (FROM stages WHERE job_id >= 0) USING (cluster_name, dt, app_id, job_id)
GROUP BY cluster_name, dt, app_id, execution_id
