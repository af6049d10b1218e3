WITH
-- include: plans/sql/readable_logs.sql
,
-- include: sources/sql/sql_events.sql
,
-- include: sources/sql/job_events.sql
, links AS (
    SELECT o.file_path, o.execution_id, j.job_id
    FROM openings o JOIN job_starts j ON j.file_path = o.file_path AND j.line_no > o.line_no
        AND o.execution_id = try_cast(regexp_extract(j.s['Properties.spark.sql.execution.id'], '^[0-9]+$') AS BIGINT)
    UNION
    SELECT file_path, execution_id, unnest([
        if(n[name] IS NULL, try_cast(json_extract(body, '/' || name) AS BIGINT[]), [n[name]])
        FOR name IN ['jobIds', 'Job IDs', 'job_ids']
        IF n[name] IS NOT NULL OR json_type(body, '/' || name) = 'ARRAY'][1])
    FROM closings
), lists AS (
    SELECT file_path, execution_id, count(job_id)::INT AS job_count,
        concat('[', string_agg(job_id::VARCHAR, ', ' ORDER BY job_id), ']') AS job_ids
    FROM openings LEFT JOIN links USING (file_path, execution_id)
    GROUP BY ALL
)
SELECT cluster_name, dt, app_id, execution_id, job_ids, job_count
FROM logs JOIN lists USING (file_path)
QUALIFY file_path = max(file_path) OVER (PARTITION BY cluster_name, dt, app_id, execution_id)
