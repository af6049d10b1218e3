SELECT dt, cluster_name, operator, count(*) AS executions, count(*) FILTER (status = 'FAILED') AS failed,
    avg(duration_ms) / 1000 AS avg_duration_sec, max(duration_ms) / 1000 AS max_duration_sec
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(physical_plan_description,
        '(?m)^([ :]*[+:]- |== Physical Plan ==\n)(\* |\*\(\d+\) )?([A-Z][A-Za-z]*)', 3))) AS operator
    FROM spark_sql_executions
)
GROUP BY dt, cluster_name, operator
