SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name ORDER BY failed_jobs DESC, app_id, app_name)::INT AS rank_no,
    * EXCLUDE (dt, cluster_name)
FROM (
    SELECT dt, cluster_name, app_id, app_name, count(DISTINCT job_id) AS job_count,
        avg(j.duration_ms) / 1000 AS avg_job_duration_sec, count(*) FILTER (j.status = 'FAILED') AS failed_jobs
    FROM spark_applications JOIN spark_jobs j USING (cluster_name, dt, app_id)
    GROUP BY ALL
)
WHERE failed_jobs > 0
QUALIFY rank_no <= 20
