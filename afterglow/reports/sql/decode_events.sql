WITH
-- include: sources/sql/log_events.sql
SELECT file_path,
    CASE WHEN e.kind IS NOT NULL THEN 'event' WHEN trim(line, E' \t\n\r') = '' THEN 'blank'
        ELSE 'skipped' END AS line_class,
    coalesce(e.kind, '') AS kind,
    count(*) AS line_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM log_lines LEFT JOIN log_events e USING (file_path, line_no)
GROUP BY ALL
