SELECT dt, cluster_name,
    row_number() OVER (PARTITION BY dt, cluster_name
        ORDER BY total DESC, app_id, stage_id, stage_name, shuffle_read_gb, shuffle_write_gb)::INT AS rank_no,
    app_id, stage_id, stage_name, shuffle_read_gb, shuffle_write_gb,
    round(100 * total / 1073741824) / 100 AS total_shuffle_gb
FROM (
    SELECT *, shuffle_read_bytes + shuffle_write_bytes AS total,
        round(100 * shuffle_read_bytes / 1073741824) / 100 AS shuffle_read_gb,
        round(100 * shuffle_write_bytes / 1073741824) / 100 AS shuffle_write_gb
    FROM spark_stages
    WHERE shuffle_read_bytes > 0 OR shuffle_write_bytes > 0
)
QUALIFY rank_no <= 20
