flows AS MATERIALIZED (
    SELECT *
    FROM (
        SELECT *,
            regexp_extract(spaced, '^ ?insert (into|overwrite) (table )?(\w+\.\w+)', 3) AS target_table,
            unnest(list_distinct(regexp_extract_all(spaced, '\b(from|join) (\w+\.\w+)', 2))) AS source_table
        FROM (SELECT *, regexp_replace(lower(sql_text), '[ \t\n\r]+', ' ', 'g') AS spaced FROM spark_sql_executions)
        WHERE status = 'SUCCEEDED'
    )
    WHERE target_table NOT IN ('', source_table)
)
