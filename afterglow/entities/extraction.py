"""Extract per-log entities from events and deduplicate them into warehouse table rows."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow import tables
from afterglow.entities import (
    applications,
    configs,
    executors,
    jobs,
    sql_executions,
    stages,
    tasks,
)
from afterglow.functions.redaction import DEFAULT_POLICY, ConfigPolicy
from afterglow.operators.joins import skew_aware_join, salted_join
from afterglow.operators.latest import repartition_by_key, latest_per_key
from afterglow.sources.event_fields import (
    APPLICATION_START,
    EVENT_FIELDS,
    STOCK_EVENT_FIELDS,
    TASK_END,
    EventFields,
    select_event_fields,
)
from afterglow.tables import APP_KEY, Table

# Log lines per salt bucket when joining the tasks of a long log to their application.
SLICE_LINES = 10_000

_EVENT_TYPES_BY_TABLE = {
    tables.APPLICATIONS: applications.EVENT_TYPES,
    tables.JOBS: jobs.KINDS,
    tables.STAGES: stages.KINDS,
    tables.EXECUTORS: executors.KINDS,
    tables.SQL_EXECUTIONS: sql_executions.KINDS,
    tables.CONFIGS: configs.KINDS,
    tables.TASKS: tasks.KINDS,
}


@dataclass(frozen=True)
class Extraction:
    """Options that control what is extracted from the logs.

    Task events make up most of a log, so they are read only for stage-level ``task_statistics`` or
    the ``task_table``. With ``stock_fields``, the Spark version, stage I/O and SQL errors are also
    read from the fields where unpatched Spark logs them.
    """

    task_statistics: bool = False
    task_table: bool = False
    stock_fields: bool = False
    config_policy: ConfigPolicy = DEFAULT_POLICY

    @property
    def tables(self) -> tuple[Table, ...]:
        return (
            (*tables.ENTITY_TABLES, tables.TASKS)
            if self.task_table
            else tables.ENTITY_TABLES
        )

    def fields(self, target_tables: Iterable[Table]) -> EventFields:
        """Return the event types and fields needed to build ``target_tables``."""
        known_fields = STOCK_EVENT_FIELDS if self.stock_fields else EVENT_FIELDS
        fields = dict(select_event_fields([APPLICATION_START], "app_id"))
        for table in target_tables:
            if (
                table == tables.STAGES
                and self.task_statistics
                and TASK_END not in fields
            ):
                fields.update(select_event_fields([TASK_END], *stages.TASK_FIELDS))
            fields.update(
                (kind, known_fields[kind])
                for kind in _EVENT_TYPES_BY_TABLE[table]
                if kind in known_fields
            )
        return fields

    def rows(self, table: Table, events: DataFrame, logs: DataFrame) -> DataFrame:
        """Build the rows of ``table``, deduplicated by key. ``logs`` must already have ``app_id``.

        Unreadable logs are skipped. When copies or attempts of an application produce the same
        key, the row with the greatest log path is kept (the latest, for numbered attempts). Ties
        within a log are broken by highest ``precedence``.
        """
        readable_logs = logs.filter("io_error IS NULL").select("file_path", *APP_KEY)
        per_log_df = self._per_log(table, events, readable_logs)
        if table == tables.TASKS:
            # Salt the join: task rows are unaggregated events, and one log may have millions.
            salt = F.floor(F.col("precedence") / SLICE_LINES)
            joined_df = salted_join(per_log_df, readable_logs, ["file_path"], salt)
            candidates = repartition_by_key(joined_df, table.key, per_log_df.count())
        else:
            candidates = skew_aware_join(per_log_df, readable_logs, ["file_path"])
        order_columns = [
            name for name in ("file_path", "precedence") if name in candidates.columns
        ]
        return latest_per_key(candidates, table.key, by=order_columns).drop(
            *order_columns
        )

    def _per_log(self, table: Table, events: DataFrame, logs: DataFrame) -> DataFrame:
        match table:
            case tables.APPLICATIONS:
                return applications.extract_applications(events, logs)
            case tables.JOBS:
                return jobs.jobs(events)
            case tables.STAGES:
                return stages.stages(events, self.task_statistics)
            case tables.EXECUTORS:
                return executors.executors(events)
            case tables.SQL_EXECUTIONS:
                return sql_executions.extract_sql_executions(events)
            case tables.CONFIGS:
                return configs.settings(events, self.config_policy)
            case tables.TASKS:
                return tasks.extract_task_ends(events)
        raise ValueError(f"{table.name} is not built from events")
