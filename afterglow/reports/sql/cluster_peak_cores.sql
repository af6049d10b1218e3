WITH
-- include: reports/sql/newest_rows.sql
, spans AS (
    SELECT cluster_name, total_cores, add_time, coalesce(remove_time, end_time) AS held_until
    FROM newest_executors
        LEFT JOIN (SELECT cluster_name, dt, app_id, max(end_time) AS end_time FROM spark_applications GROUP BY ALL)
        USING (cluster_name, dt, app_id)
    WHERE held_until > add_time AND total_cores > 0
), starts AS (
    SELECT *, (SELECT sum(total_cores) FROM spans o
        WHERE o.cluster_name = s.cluster_name AND o.add_time <= s.add_time AND s.add_time < o.held_until) AS held
    FROM spans s
)
SELECT cluster_name, strftime(epoch_ms(add_time), '%Y-%m-%d') AS start_day, count(*) AS started_executors,
    max(held)::BIGINT AS peak_cores, first(add_time ORDER BY held DESC, add_time) AS peak_time
FROM starts
GROUP BY ALL
