job_starts AS (
    SELECT *, n['Job ID'] AS job_id
    FROM typed_events
    WHERE kind = 'SparkListenerJobStart' AND job_id IS NOT NULL
), job_ends AS (
    SELECT *, n['Job ID'] AS job_id,
        lower(coalesce(s['Job Result'], s['Job Result.Result'], s['Job Result.result'], 'success')) AS result,
        NOT (contains(result, 'succeed') OR contains(result, 'success')) AS failed
    FROM typed_events
    WHERE kind = 'SparkListenerJobEnd' AND job_id IS NOT NULL
), failed_jobs AS (
    SELECT DISTINCT file_path, job_id
    FROM job_starts JOIN job_ends USING (file_path, job_id)
    WHERE failed AND job_ends.line_no > job_starts.line_no
)
