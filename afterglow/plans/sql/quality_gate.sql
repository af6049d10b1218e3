WITH apps AS (
    SELECT dt, cluster_name, count(*) AS stored, count(*) FILTER (app_id IS NULL) AS nameless,
        count(*) FILTER (start_time > end_time) AS backwards,
        count(DISTINCT app_id) FILTER (copies > 1) AS repeated
    FROM (SELECT *, count(*) OVER (PARTITION BY dt, cluster_name, app_id) AS copies FROM spark_applications)
    GROUP BY ALL
), files AS (
    SELECT dt, cluster_name, count(*) FILTER ('FAILED' IN statuses AND 'SUCCESS' NOT IN statuses) / count(*) AS lost
    FROM (SELECT dt, cluster_name, file_path, list(status) AS statuses FROM spark_parser_status GROUP BY ALL)
    GROUP BY ALL
), verdicts AS (
    SELECT dt, cluster_name, rule_name, coalesce(figure, 0)::DOUBLE AS observed,
        CASE rule_name WHEN 'min_expected_records' THEN observed >= 1000
            WHEN 'max_failure_rate' THEN observed <= 0.05 ELSE observed = 0 END AS passed
    FROM (FROM apps FULL JOIN files USING (dt, cluster_name)), LATERAL (VALUES
        ('null_check', nameless), ('time_validation', backwards), ('duplicate_check', repeated),
        ('min_expected_records', stored), ('max_failure_rate', lost)) AS rules(rule_name, figure)
)
SELECT *, bool_and(passed) OVER (PARTITION BY dt, cluster_name) AS day_passed FROM verdicts
