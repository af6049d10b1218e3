WITH RECURSIVE
-- include: reports/sql/table_flows.sql
, edges AS MATERIALIZED (
    SELECT DISTINCT source_table, target_table FROM flows
), tables AS MATERIALIZED (
    SELECT source_table AS table_name FROM edges UNION SELECT target_table FROM edges
), walks AS (
    SELECT table_name, 0 AS steps, table_name AS root FROM tables WHERE table_name NOT IN (SELECT target_table FROM edges)
    UNION ALL
    SELECT target_table, steps + 1, min(root)
    FROM walks JOIN edges ON source_table = table_name
    WHERE steps < (SELECT count(*) FROM tables)
    GROUP BY ALL
)
SELECT table_name, min(steps) AS hops, arg_min(root, steps) AS nearest_root
FROM tables LEFT JOIN walks USING (table_name)
GROUP BY table_name
