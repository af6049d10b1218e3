WITH steps AS (
    SELECT *, regexp_replace(sql_text, '''[^'']*''', '?', 'g') AS unquoted,
        translate(unquoted, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        regexp_replace(lowered, '\b[0-9]+\b', '?', 'g') AS unnumbered,
        trim(regexp_replace(unnumbered, '[ \t\n\r]+', ' ', 'g'), ' ') AS spaced
    FROM spark_sql_executions
    WHERE trim(sql_text, E' \t\n\r') <> ''
)
SELECT regexp_replace(spaced, '\?([, ]*\?)+', '?', 'g') AS template, count(*) AS executions,
    count(*) FILTER (status = 'FAILED') AS failed, count(DISTINCT (cluster_name, dt, app_id)) AS app_count,
    sum(duration_ms)::BIGINT AS total_duration_ms, max(duration_ms) AS max_duration_ms
FROM steps
GROUP BY ALL
