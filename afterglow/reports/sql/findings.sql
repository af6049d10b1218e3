SELECT DISTINCT cluster_name, dt, app_id, 'app_failed' AS rule_id, 'CRITICAL' AS severity,
    NULL::DOUBLE AS observed, NULL::BIGINT AS stage_id
FROM spark_applications
WHERE status = 'FAILED'
UNION ALL
SELECT cluster_name, dt, app_id, 'long_running', 'INFO', max(duration_ms), NULL
FROM spark_applications
GROUP BY cluster_name, dt, app_id
HAVING max(duration_ms) > 3600000
UNION ALL
SELECT cluster_name, dt, app_id, 'stage_skew', if(skew_factor > 10, 'CRITICAL', 'WARNING'), skew_factor, stage_id
FROM spark_stages
QUALIFY skew_factor > 5
    AND row_number() OVER (PARTITION BY cluster_name, dt, app_id ORDER BY skew_factor DESC, stage_id) = 1
