WITH
-- include: sources/sql/log_events.sql
SELECT file_path, kind, count(*) AS event_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM log_events
GROUP BY ALL
