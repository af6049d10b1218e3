WITH calendar AS (
    SELECT cluster_name,
        strftime(unnest(generate_series(min(dt)::DATE, max(dt)::DATE, INTERVAL 1 DAY)), '%Y-%m-%d') AS dt
    FROM spark_applications
    GROUP BY cluster_name
), volumes AS (
    SELECT *,
        (SELECT count(*) FROM spark_applications a WHERE a.cluster_name = c.cluster_name AND a.dt = c.dt) AS app_count,
        (SELECT count(DISTINCT file_path) FROM spark_parser_status p
            WHERE p.cluster_name = c.cluster_name AND p.dt = c.dt AND status = 'SUCCESS') AS file_count
    FROM calendar c
)
SELECT *, lag(app_count) OVER (PARTITION BY cluster_name ORDER BY dt) AS previous_count,
    100 * (app_count - previous_count) / nullif(previous_count, 0) AS change_pct,
    coalesce(abs(app_count - previous_count) > 0.3 * previous_count, false) AS alert
FROM volumes
