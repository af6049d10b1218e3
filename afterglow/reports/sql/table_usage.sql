WITH statements AS (
    SELECT cluster_name, dt, app_id,
        regexp_replace(lower(sql_text), '(?s)''([^''\\]|\\.)*''|"([^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/', ' ', 'g') AS code,
        regexp_replace(regexp_replace(code, '[\s`]+', ' ', 'g'), ' ?\. ?', '.', 'g') AS spaced,
        regexp_replace(replace(spaced, 'spark_catalog.', ''),
            '\b((drop|alter|analyze|refresh|repair|uncache) table( if exists)?'
            || '|desc(ribe)?( table)?( extended| formatted)?|show (partitions|create table)) [\w.]+', '', 'g') AS acting,
        regexp_extract_all(acting, '\b(?:(?:into|overwrite)(?: table)?|update|delete from|truncate table'
            || '|(?:create|replace)(?: external)? table(?: if not exists)?) ([a-z_]\w*\.\w+)', 1) AS targets,
        regexp_extract_all(acting, '\b(?:from|join|using|table) ([a-z_]\w*\.\w+)', 1) AS sources,
        list_distinct(regexp_extract_all(acting, '(\w+\.\w+)[\w.]*', 1)) AS mentioned
    FROM spark_sql_executions
    WHERE status = 'SUCCEEDED'
), uses AS (
    SELECT *, list_contains(targets, table_name) AS written
    FROM (SELECT *, unnest(mentioned) AS table_name FROM statements)
    WHERE table_name IN (SELECT unnest(targets || sources) FROM statements)
)
SELECT table_name, count(*) FILTER (written) AS writes, count(*) FILTER (NOT written) AS reads,
    count(DISTINCT (cluster_name, dt, app_id)) FILTER (NOT written) AS reading_apps,
    max(dt) FILTER (written) AS last_written_dt, max(dt) FILTER (NOT written) AS last_read_dt,
    last_read_dt IS NULL AS never_read
FROM uses
GROUP BY table_name
