"""Daily load of event logs into the entity tables and the ledger."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.entities.applications import identify
from afterglow.entities.extraction import Extraction
from afterglow.functions.columns import count_status
from afterglow.functions.dates import validate_date, yesterday
from afterglow.operators.joins import skew_aware_join, union_all
from afterglow.plans.maintenance import copy_tables, compare_row_counts
from afterglow.plans.quarantine import FailureLimits, write_to_quarantine
from afterglow.scratch import materialize, materialize_and_count, workspace
from afterglow.session import run_concurrently
from afterglow.sources.logs import LogSource, LogTables
from afterglow.sources.tables import FULL_SCOPE, Scope, Source
from afterglow.tables import (
    APP_KEY,
    APP_LOGS,
    APPLICATIONS,
    CONFIGS,
    DAY_KEY,
    EXECUTORS,
    FILE_KEY,
    HISTORY_TABLES,
    JOBS,
    LEDGER,
    SQL_EXECUTIONS,
    STAGES,
    TASKS,
    WAREHOUSE_TABLES,
    Table,
)
from afterglow.warehouse import ledger
from afterglow.warehouse.catalog import Warehouse
from afterglow.warehouse.layout import count_rows_per_day

FILE_ERROR_POLICIES = ("skip", "quarantine", "fail")

_ROW_COUNT_COLUMNS = {
    APPLICATIONS: "app_rows",
    JOBS: "job_rows",
    STAGES: "stage_rows",
    EXECUTORS: "executor_rows",
    SQL_EXECUTIONS: "sql_rows",
    CONFIGS: "config_rows",
    TASKS: "task_rows",
}


class LoadFailed(RuntimeError):
    """Raised when more logs are unreadable than the options allow, or a reload finds no logs."""


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    With ``resume``, files that the ledger shows as loaded are skipped. ``on_file_error`` controls
    unreadable files: 'skip' records them in the ledger and continues, 'quarantine' also quarantines
    them, and 'fail' aborts the load before anything is written.
    """

    extraction: Extraction = Extraction()
    resume: bool = True
    on_file_error: str = "skip"
    limits: FailureLimits = FailureLimits()

    def __post_init__(self):
        if self.on_file_error not in FILE_ERROR_POLICIES:
            raise ValueError(f"on_file_error must be one of {FILE_ERROR_POLICIES}")


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadResult:
    """Result of a completed load. Holds summary statistics per cluster and day, no scratch data."""

    warehouse: Warehouse
    process_time: Column
    summary: DataFrame

    def statistics(self) -> DataFrame:
        """Return file counts by status, the failure flag and table row counts per cluster and day.

        The failure threshold applies to all selected files, including those already loaded, so
        retrying a day's few failed files does not fail the run.
        """
        return self.summary

    @property
    def entries(self) -> DataFrame:
        """The rows that this load added to the ledger, with the ``app_id`` of the loaded logs."""
        days = count_rows_per_day(self.summary)
        ledger_df = self.warehouse.read_days(LEDGER, days)
        new_entries = ledger_df.filter(F.col("process_time") == self.process_time)
        loaded_logs = self.warehouse.read_days(APP_LOGS, days).withColumn(
            "status", F.lit("SUCCESS")
        )
        return new_entries.join(loaded_logs, [*FILE_KEY, "status"], "left").drop(
            "process_time", "create_time"
        )

    def raise_if_failed(self) -> None:
        worst_day = (
            self.statistics().filter("run_failed").orderBy("success_pct").first()
        )
        if worst_day:
            raise LoadFailed(
                f"{worst_day.failed_files} of {worst_day.total_files} logs of {worst_day.cluster_name} "
                f"on {worst_day.dt} could not be read"
            )


def load(
    logs: LogSource,
    warehouse: Warehouse,
    scope: Scope = FULL_SCOPE,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Load the logs in ``scope``, which may span multiple days and clusters."""
    with workspace(warehouse.spark):
        return load_files(logs, logs.pick(scope), warehouse, options)


def load_day(
    logs: LogSource,
    warehouse: Warehouse,
    cluster: str | None = None,
    target_date: str | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Run the scheduled load for one day (yesterday by default), for one cluster or all clusters.

    If too many files are unreadable, raises :class:`LoadFailed` after loading the rest.
    """
    day = yesterday() if target_date is None else target_date
    result = load(logs, warehouse, Scope(dt=day, cluster=cluster), options)
    result.raise_if_failed()
    return result


def reload_day(
    logs: LogSource,
    warehouse: Warehouse,
    day: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    even_without_logs: bool = False,
) -> LoadResult:
    """Drop the ``day`` partition from every table, for all clusters, and reload it.

    The logs are listed first, so a wrong path or expired logs abort the job before any data is
    deleted. The ledger partition is dropped before the others, so the ledger never reports deleted
    data as loaded.
    """
    with workspace(warehouse.spark):
        files = logs.pick(Scope(dt=validate_date(day)))
        if not even_without_logs and files.isEmpty():
            raise LoadFailed(
                f"there are no logs of {day}, so the day was left as it is"
            )
        warehouse.drop_day(LEDGER, day)
        data_tables = (
            table for table in (*WAREHOUSE_TABLES, APP_LOGS) if table != LEDGER
        )
        run_concurrently(
            warehouse.spark, data_tables, lambda table: warehouse.drop_day(table, day)
        )
        return load_files(logs, files, warehouse, options)


def load_files(
    logs: LogSource,
    selected_files: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions,
    one_of_many: bool = False,
) -> LoadResult:
    """Load the selected log files, reading and parsing them once for all tables.

    Tables are upserted by key and the ledger is written last, so the load is idempotent: it can be
    retried after a failure at any point without adding duplicates. The final tables do not depend
    on load order or batching. Set ``one_of_many`` when a day is loaded in several batches, to
    append files instead of rewriting the partition unless keys overlap.
    """
    pending_files = selected_files
    extraction = options.extraction
    fields = extraction.fields(extraction.tables)
    policy = extraction.config_policy
    merge = warehouse.add if one_of_many else warehouse.upsert

    def write_tables(events: DataFrame, outcomes: DataFrame) -> dict[Table, DataFrame]:
        def extract_rows(table: Table) -> DataFrame:
            if table == APP_LOGS:
                return outcomes.filter("io_error IS NULL").select("file_path", *APP_KEY)
            return extraction.rows(table, events, outcomes)

        tables = (*extraction.tables, APP_LOGS)
        return run_concurrently(
            warehouse.spark, tables, lambda table: merge(table, extract_rows(table))
        )

    if options.resume and warehouse.has(LEDGER):
        ledger_df = warehouse.read_days(LEDGER, count_rows_per_day(selected_files))
        pending_files = materialize(
            ledger.pending(selected_files, ledger_df), "pending"
        )
    is_first_load = not warehouse.has(APP_LOGS)
    with logs.parse(pending_files, fields, policy) as (parsed_files, events):
        outcomes = materialize(identify(parsed_files, events), "outcomes")
        failed_files = outcomes.filter("io_error IS NOT NULL")
        if options.on_file_error == "fail" and (first_failure := failed_files.first()):
            raise LoadFailed(
                f"{first_failure.file_path} could not be read: {first_failure.io_error}"
            )
        written_dfs = write_tables(events, outcomes)
    if not is_first_load and (
        superseding_logs := _find_superseding_logs(logs, outcomes, warehouse)
    ):
        with logs.parse(superseding_logs, fields, policy) as (parsed_files, events):
            write_tables(
                events, materialize(identify(parsed_files, events), "outcomes")
            )
    if options.on_file_error == "quarantine":
        write_to_quarantine(failed_files, logs.lines(failed_files), warehouse)

    process_time = F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )
    entries = ledger.entries(outcomes).withColumn("process_time", process_time)
    warehouse.append(LEDGER, entries)
    summary = _summarize_load(selected_files, entries, written_dfs, options.limits)
    return LoadResult(
        warehouse, process_time, warehouse.spark.createDataFrame(summary.toArrow())
    )


def _find_superseding_logs(
    logs: LogSource, new_logs: DataFrame, warehouse: Warehouse
) -> DataFrame | None:
    """Find previously loaded logs that take precedence over ``new_logs`` and must be reapplied."""
    min_paths = new_logs.groupBy(*APP_KEY).agg(F.min("file_path").alias("earliest"))
    loaded_logs = warehouse.read_days(APP_LOGS, count_rows_per_day(new_logs))
    superseding_logs = (
        skew_aware_join(loaded_logs, min_paths, APP_KEY)
        .filter("file_path > earliest")
        .join(new_logs, list(FILE_KEY), "left_anti")
    )
    superseding_logs, log_count = materialize_and_count(
        superseding_logs.select(*FILE_KEY), "outranking"
    )
    if not log_count:
        return None
    days = superseding_logs.select(*DAY_KEY).distinct().collect()
    source_files = union_all(
        logs.pick(Scope(dt=day, cluster=cluster)) for day, cluster in days
    )
    return materialize(
        source_files.join(superseding_logs, list(FILE_KEY), "left_semi"), "later"
    )


def _summarize_load(
    selected_files: DataFrame,
    entries: DataFrame,
    written_dfs: Mapping[Table, DataFrame],
    limits: FailureLimits,
) -> DataFrame:
    entity_dfs = {
        _ROW_COUNT_COLUMNS[table]: written_dfs[table]
        for table in written_dfs
        if table != APP_LOGS
    }
    dfs_to_count = {**entity_dfs, "picked_files": selected_files}
    tagged_dfs = (
        df.select(*DAY_KEY, F.lit(True).alias(name))
        for name, df in dfs_to_count.items()
    )
    return (
        union_all([entries.select(*DAY_KEY, "status"), *tagged_dfs])
        .groupBy(*DAY_KEY)
        .agg(
            F.count("status").alias("total_files"),
            count_status("SUCCESS").alias("success_files"),
            count_status("FAILED").alias("failed_files"),
            *(F.count(name).alias(name) for name in dfs_to_count),
        )
        .filter("total_files > 0")
        .select(
            "cluster_name",
            "dt",
            "total_files",
            "success_files",
            "failed_files",
            (100 * F.col("success_files") / F.col("total_files")).alias("success_pct"),
            limits.rate_exceeded("failed_files", "picked_files").alias("run_failed"),
            *entity_dfs,
        )
    )


def daily_log_load(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load the collected logs into the entity tables and the ledger, and return load statistics."""
    warehouse = warehouse or Warehouse.temporary(spark)
    return load(LogTables(spark, source), warehouse, scope, options).statistics()


def resume_daily_load(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load only the logs that the ledger does not show as loaded, and return the new ledger rows.

    A dry run starts from a copy of the ledger in ``source``, if one exists.
    """
    if warehouse is None:
        warehouse = copy_tables(source, Warehouse.temporary(spark), [LEDGER])
    return load(LogTables(spark, source), warehouse, scope).entries.select(
        "file_path",
        "cluster_name",
        "dt",
        "process_date",
        "status",
        "record_count",
        "duration_ms",
        "error_msg",
        "app_id",
    )


def rerun_day(
    spark: SparkSession, source: Source, *, target_date: str | None = None
) -> DataFrame:
    """Dry-run a day's reload (yesterday by default) on a copy, and compare partition row counts."""
    temp_warehouse = copy_tables(source, Warehouse.temporary(spark), HISTORY_TABLES)
    reload_day(
        LogTables(spark, source),
        temp_warehouse,
        target_date or yesterday(),
        even_without_logs=True,
    )
    return compare_row_counts(source, temp_warehouse, HISTORY_TABLES)
