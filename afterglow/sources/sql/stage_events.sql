stage_events AS (
    SELECT *, n['Stage Info.Stage ID'] AS stage_id,
        coalesce(n['Stage Info.Stage Attempt ID'], 0) AS attempt_id
    FROM typed_events
    WHERE stage_id IS NOT NULL
), completions AS (
    SELECT *, lag(line_no) OVER (PARTITION BY file_path, stage_id, attempt_id ORDER BY line_no) AS previous
    FROM stage_events
    WHERE kind = 'SparkListenerStageCompleted'
), last_completions AS (
    SELECT * FROM completions QUALIFY line_no = max(line_no) OVER (PARTITION BY file_path, stage_id)
)
