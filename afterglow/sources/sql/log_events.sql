json_lines AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS body FROM log_lines
), log_events AS MATERIALIZED (
    SELECT file_path, line_no, body, string_split(body ->> '/Event', '.')[-1] AS kind
    FROM json_lines
    WHERE json_type(body, '/Event') = 'VARCHAR' AND (body ->> '/Event') <> ''
), leaves AS (
    -- Every whole number and every non-empty text of an event, under a path like 'Task Info.Host'.
    SELECT file_path, line_no, replace(substr(node.fullkey, 3), '"', '') AS path,
        CASE WHEN node.type IN ('BIGINT', 'UBIGINT') THEN try_cast(node.atom AS BIGINT) END AS number,
        CASE WHEN node.type = 'VARCHAR' THEN nullif(node.atom ->> '$', '') END AS text
    FROM log_events, json_tree(body) AS node
    WHERE kind <> 'SparkListenerEnvironmentUpdate'
    QUALIFY row_number() OVER (PARTITION BY file_path, line_no, node.fullkey ORDER BY node.id DESC) = 1
), typed_events AS MATERIALIZED (
    SELECT *
    FROM log_events LEFT JOIN (
        SELECT file_path, line_no,
            map_from_entries(list((path, number))) AS n, map_from_entries(list((path, text))) AS s
        FROM leaves
        GROUP BY ALL
    ) USING (file_path, line_no)
)
