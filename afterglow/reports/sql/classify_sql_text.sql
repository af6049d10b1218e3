WITH
-- include: sources/sql/log_events.sql
,
-- include: sources/sql/sql_events.sql
SELECT file_path, line_no, execution_id, text_source, statement AS sql_text FROM sql_events WHERE is_start
