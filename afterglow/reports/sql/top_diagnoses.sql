WITH findings AS (
-- include: reports/sql/findings.sql
)
SELECT dt, row_number() OVER (PARTITION BY dt ORDER BY severity, cluster_name, app_id, rule_id)::INT AS rank_no,
    cluster_name, app_id, rule_id, severity,
    count(*) FILTER (severity = 'CRITICAL') OVER (PARTITION BY dt) AS day_critical,
    count(*) FILTER (severity = 'WARNING') OVER (PARTITION BY dt) AS day_warning
FROM findings
WHERE severity <> 'INFO'
QUALIFY rank_no <= 20
