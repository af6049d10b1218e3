sql_events AS (
    SELECT *,
        coalesce(
            n['executionId'], try_cast(regexp_extract(s['executionId'], '^[0-9]+$') AS BIGINT),
            n['Execution ID'], try_cast(regexp_extract(s['Execution ID'], '^[0-9]+$') AS BIGINT),
            n['execution_id'], try_cast(regexp_extract(s['execution_id'], '^[0-9]+$') AS BIGINT)
        ) AS execution_id,
        kind = 'SparkListenerSQLExecutionStart' AS is_start,
        coalesce(nullif(n['timestamp'], 0), nullif(n['time'], 0), nullif(n['Timestamp'], 0)) AS event_time,
        coalesce(s['sqlText'], s['SQL Text'], s['sql']) AS given_text,
        upper(trim(s['description'], E' \t\n\r')) AS shouted,
        CASE WHEN trim(given_text, E' \t\n\r') <> '' THEN 'sql_text'
            WHEN regexp_matches(shouted, ' AT |\.JAVA:|\.SCALA:|\.PY:|\$\$ANONFUN|NATIVEMETHODACCESSORIMPL|LAMBDA\$')
                THEN 'none'
            WHEN regexp_matches(shouted, '^(SELECT|INSERT|UPDATE|DELETE|CREATE|DROP|ALTER|TRUNCATE|MERGE'
                || '|WITH|SHOW|DESCRIBE|EXPLAIN|USE|SET|ANALYZE|GRANT|REVOKE|LOAD|UNLOAD|MSCK|REFRESH'
                || '|CACHE|UNCACHE|ADD|LIST|RESET)') THEN 'description'
            ELSE 'none' END AS text_source,
        CASE text_source WHEN 'sql_text' THEN given_text WHEN 'description' THEN s['description'] END AS statement
    FROM typed_events
    WHERE kind IN ('SparkListenerSQLExecutionStart', 'SparkListenerSQLExecutionEnd')
), openings AS (
    SELECT *
    FROM sql_events
    WHERE statement IS NOT NULL AND execution_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_path, execution_id ORDER BY is_start DESC, if(is_start, -line_no, line_no))
), closings AS (
    SELECT e.*
    FROM sql_events e JOIN openings o USING (file_path, execution_id)
    WHERE NOT e.is_start AND e.line_no >= o.line_no
)
