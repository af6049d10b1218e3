WITH links AS (
    SELECT *, unnest(if(len(types) > 0 AND list_has_all(['BIGINT', 'UBIGINT'], types),
        list_distinct(try_cast(ids AS BIGINT[])), [NULL])) AS job_id
    FROM (
        SELECT *, CASE WHEN json_valid(job_ids) THEN job_ids::JSON END AS ids, json_type(ids, '$[*]') AS types
        FROM spark_sql_executions
    )
)
SELECT dt, cluster_name, app_id, execution_id, job_id, j.create_time IS NOT NULL AS job_found,
    substr(sql_text, 1, 80) AS sql_preview, s.duration_ms / 1000 AS sql_duration_sec,
    j.duration_ms / 1000 AS job_duration_sec, j.status AS job_status
FROM links s LEFT JOIN spark_jobs j USING (cluster_name, dt, app_id, job_id)
