WITH RECURSIVE
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/stage_events.sql
, stages AS MATERIALIZED (
    SELECT file_path, stage_id, try_cast(body -> '/Stage Info/Parent IDs' AS BIGINT[]) AS parents,
        greatest(coalesce(n['Stage Info.Completion Time'] - n['Stage Info.Submission Time'], 0), 0) AS duration_ms
    FROM last_completions
), edges AS MATERIALIZED (
    SELECT file_path, stage_id, duration_ms, unnest(parents) AS parent FROM stages
), chains AS (
    SELECT file_path, stage_id, duration_ms, duration_ms AS path_ms, 1 AS depth FROM stages
    UNION
    SELECT e.file_path, e.stage_id, e.duration_ms, c.path_ms + e.duration_ms, c.depth + 1
    FROM chains c JOIN edges e ON e.file_path = c.file_path AND e.parent = c.stage_id AND e.parent < e.stage_id
)
SELECT file_path, stage_id, duration_ms, max(path_ms) AS path_ms, max(depth) AS depth FROM chains GROUP BY ALL
