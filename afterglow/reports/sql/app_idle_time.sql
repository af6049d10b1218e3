WITH
-- include: reports/sql/newest_rows.sql
, ended AS (
    SELECT * FROM newest_apps WHERE start_time > 0 AND end_time > start_time
), spans AS (
    SELECT cluster_name, dt, app_id, job_id, greatest(submission_time, start_time) AS began,
        least(completion_time, end_time) AS stopped
    FROM newest_jobs JOIN ended USING (cluster_name, dt, app_id)
    WHERE submission_time IS NOT NULL AND stopped > began
), gains AS (
    -- What each job adds to the time covered by those that began before it.
    SELECT cluster_name, dt, app_id, 1 + count(*) FILTER (other.stopped > own.began) AS running,
        greatest(own.stopped - greatest(own.began, max(other.stopped)), 0) AS gain
    FROM spans own LEFT JOIN (SELECT cluster_name c, dt d, app_id a, job_id, began, stopped FROM spans) other
        ON (cluster_name, dt, app_id) = (c, d, a) AND (other.began, other.job_id) < (own.began, own.job_id)
    GROUP BY cluster_name, dt, app_id, own.job_id, own.began, own.stopped
)
SELECT cluster_name, dt, app_id, app_name, coalesce(max(running), 0) AS peak_jobs,
    end_time - start_time AS lifetime_ms, lifetime_ms - coalesce(sum(gain), 0)::BIGINT AS idle_ms,
    idle_ms / lifetime_ms AS idle_share
FROM ended LEFT JOIN gains USING (cluster_name, dt, app_id)
GROUP BY cluster_name, dt, app_id, app_name, start_time, end_time
