WITH loaded AS (
    SELECT cluster_name, dt, regexp_replace(string_split(file_path, '/')[-1], '\.inprogress$', '') AS app_id
    FROM spark_parser_status
    WHERE status = 'SUCCESS'
)
SELECT cluster_name, dt, app_id, 'missing_application' AS problem, count(*) AS row_count
FROM loaded ANTI JOIN spark_applications USING (cluster_name, dt, app_id)
GROUP BY ALL
UNION ALL
SELECT cluster_name, dt, app_id, 'missing_ledger', count(*)
FROM spark_applications ANTI JOIN loaded USING (cluster_name, dt, app_id)
GROUP BY ALL
