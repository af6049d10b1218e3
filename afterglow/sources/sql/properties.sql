environments AS (
    SELECT file_path, line_no,
        if(len(json_keys(body, '/Environment Update')) > 0, body -> '/Environment Update', body) AS holder
    FROM log_events
    WHERE kind = 'SparkListenerEnvironmentUpdate'
), bags AS (
    SELECT file_path, line_no, true AS of_spark, holder -> '/Spark Properties' AS bag FROM environments
    UNION ALL
    SELECT file_path, line_no, false, holder -> '/System Properties' FROM environments
), written_properties AS (
    SELECT file_path, line_no, of_spark, entry.id AS place,
        if(json_type(bag) = 'OBJECT', entry.key, entry.value ->> 0) AS config_key,
        if(json_type(bag) = 'OBJECT', entry.value ->> '$', entry.value ->> 1) AS raw_value
    FROM bags, json_each(bag) AS entry
    WHERE json_type(bag) = 'OBJECT' OR json_array_length(entry.value) >= 2
), properties AS (
    SELECT file_path, line_no, config_key,
        CASE WHEN of_spark THEN 1 WHEN starts_with(config_key, 'java.') THEN 3 ELSE 2 END AS section,
        regexp_matches(lower(config_key), 'password|secret|token|credential|key') AS is_secret,
        min(place) AS place,
        last(raw_value ORDER BY place) AS raw_value
    FROM written_properties
    WHERE config_key IS NOT NULL
    GROUP BY ALL
), kept_spark_properties AS (
    SELECT *
    FROM properties
    WHERE section = 1 AND starts_with(config_key, 'spark.')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no, place) <= 200
)
