SELECT cluster_name, dt, app_id, rule_id, rule_desc, severity, diagnosis_detail, suggestion
FROM spark_diagnosis
WHERE severity IN ('CRITICAL', 'WARNING')
