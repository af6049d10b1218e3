"""Schemas and keys of every table that the library reads or writes.

Columns named ``*_time`` of type bigint hold epoch milliseconds. Timestamps are timezone-naive
UTC. ``dt`` is the partition date, formatted as yyyy-MM-dd.
"""

from dataclasses import dataclass

DAY_KEY = ("dt", "cluster_name")
APP_KEY = ("cluster_name", "dt", "app_id")
FILE_KEY = ("cluster_name", "dt", "file_path")

# Placeholder for an ID, name or host that is missing from the log.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, key and maximum number of data files per partition."""

    name: str
    comment: str
    ddl: str
    key: tuple[str, ...]
    max_files: int = 20

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def stored_types(self) -> dict[str, str]:
        """The warehouse column types. Hive lacks ``timestamp_ntz``, so ``timestamp`` is used."""
        return {name: dtype.removesuffix("_ntz") for name, dtype in self.types.items()}

    @property
    def stored_ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.stored_types.items())

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns, excluding ``create_time``."""
        return [name for name in self.columns if name not in (*self.key, "create_time")]


def _define_entity_table(
    name: str, comment: str, columns: str, *id_columns: str, max_files: int = 20
) -> Table:
    ddl = f"cluster_name string, app_id string, {columns}, create_time timestamp_ntz, dt string"
    return Table(name, comment, ddl, (*APP_KEY, *id_columns), max_files)


LOG_CLUSTERS = Table(
    "log_clusters",
    "Where each cluster keeps its event logs",
    "cluster_name string, event_log_dir string, use_date_subdir boolean, date_dir_format string",
    ("cluster_name",),
)
LOG_FILES = Table(
    "log_files",
    "The listing of the log folders",
    """file_path string, cluster_name string, modification_time timestamp_ntz, length bigint,
    io_error string""",
    ("file_path",),
)
LOG_LINES = Table(
    "log_lines",
    "The lines of the listed logs",
    "file_path string, line_no bigint, line string",
    ("file_path", "line_no"),
)
LOG_ARCHIVE = Table(
    "log_archive",
    "Older logs as whole files, plain or compressed",
    "file_path string, cluster_name string, content binary",
    ("file_path",),
)
LOG_PACKED = Table(
    "log_packed",
    "Logs as Spark stores them: single or rolled, plain or in its block compressions",
    "file_path string, cluster_name string, modification_time timestamp_ntz, content binary",
    ("file_path",),
)

APPLICATIONS = _define_entity_table(
    "spark_applications",
    "One row per application",
    """app_name string, start_time bigint, end_time bigint, duration_ms bigint, status string,
    app_user string, spark_version string, executor_count int, total_cores int,
    total_memory_mb bigint""",
    max_files=40,
)
JOBS = _define_entity_table(
    "spark_jobs",
    "One row per job",
    """job_id bigint, submission_time bigint, completion_time bigint, duration_ms bigint,
    status string, stage_count int""",
    "job_id",
    max_files=40,
)
STAGES = _define_entity_table(
    "spark_stages",
    "One row per stage, from its last completed attempt",
    """job_id bigint, stage_id bigint, stage_name string, submission_time bigint,
    completion_time bigint, duration_ms bigint, status string, input_bytes bigint,
    input_records bigint, output_bytes bigint, output_records bigint, shuffle_read_bytes bigint,
    shuffle_read_records bigint, shuffle_write_bytes bigint, shuffle_write_records bigint,
    num_tasks int, num_failed_tasks int, task_duration_p50 bigint, task_duration_p75 bigint,
    task_duration_p95 bigint, task_duration_max bigint, skew_factor double,
    input_skew_factor double, peak_memory_max bigint""",
    "stage_id",
    max_files=40,
)
EXECUTORS = _define_entity_table(
    "spark_executors",
    "One row per executor",
    """executor_id string, host string, add_time bigint, remove_time bigint, total_cores int,
    max_memory_mb bigint""",
    "executor_id",
)
SQL_EXECUTIONS = _define_entity_table(
    "spark_sql_executions",
    "One row per SQL statement run",
    """execution_id bigint, sql_text string, description string, physical_plan_description string,
    start_time bigint, end_time bigint, duration_ms bigint, job_ids string, status string,
    error_message string""",
    "execution_id",
)
CONFIGS = _define_entity_table(
    "spark_configs",
    "One row per application and setting",
    "config_key string, config_value string, config_category string",
    "config_key",
)
TASKS = _define_entity_table(
    "spark_tasks",
    "One row per task; large, and loaded only on request",
    """stage_id bigint, task_id bigint, executor_id string, host string, launch_time bigint,
    finish_time bigint, duration_ms bigint, status string, input_bytes bigint, output_bytes bigint,
    shuffle_read_bytes bigint, shuffle_write_bytes bigint, gc_time bigint""",
    "task_id",
    max_files=4000,
)
DIAGNOSIS = _define_entity_table(
    "spark_diagnosis",
    "One row per application and rule that it meets",
    "rule_id string, rule_desc string, severity string, diagnosis_detail string, suggestion string",
    "rule_id",
)
LEDGER = Table(
    "spark_parser_status",
    "The ledger: one row per log file and load attempt",
    """cluster_name string, file_path string, process_date string, status string, record_count int,
    process_time timestamp_ntz, duration_ms bigint, error_msg string, dt string""",
    FILE_KEY,
)
APP_LOGS = Table(
    "spark_application_logs",
    "One row per loaded log, with its application",
    "cluster_name string, app_id string, file_path string, create_time timestamp_ntz, dt string",
    FILE_KEY,
)
QUARANTINED_FILES = Table(
    "spark_quarantined_files",
    "One row per unreadable log, with its error",
    """cluster_name string, file_path string, error_msg string, saved_lines bigint,
    create_time timestamp_ntz, dt string""",
    FILE_KEY,
)
QUARANTINED_LINES = Table(
    "spark_quarantined_lines",
    "The lines that could still be read from unreadable logs",
    "cluster_name string, file_path string, line_no bigint, line string, dt string",
    (*FILE_KEY, "line_no"),
    max_files=4000,
)

COLLECTED_TABLES = (LOG_CLUSTERS, LOG_FILES, LOG_LINES, LOG_ARCHIVE, LOG_PACKED)
ENTITY_TABLES = (APPLICATIONS, JOBS, STAGES, EXECUTORS, SQL_EXECUTIONS, CONFIGS)
HISTORY_TABLES = (*ENTITY_TABLES, LEDGER)
WAREHOUSE_TABLES = (*HISTORY_TABLES, DIAGNOSIS, TASKS)
