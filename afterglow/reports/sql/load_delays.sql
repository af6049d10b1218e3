SELECT dt, cluster_name, count(*) AS app_count, count(*) FILTER (arrival >= dt::DATE + INTERVAL 2 DAY) AS late_apps,
    count(*) FILTER (writes > 1) AS reloaded_apps, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM (
    SELECT dt, cluster_name, min(create_time) AS arrival, count(DISTINCT create_time) AS writes
    FROM spark_applications
    GROUP BY dt, cluster_name, app_id
)
GROUP BY dt, cluster_name
