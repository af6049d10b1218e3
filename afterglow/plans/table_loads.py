"""Single-table loads for backfills. These do not read or update the ingestion ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.entities.applications import identify
from afterglow.entities.extraction import Extraction
from afterglow.entities.stages import TASK_STATISTICS
from afterglow.functions.columns import fill_null
from afterglow.functions.redaction import DEFAULT_POLICY, ConfigPolicy
from afterglow.operators.joins import skew_aware_join
from afterglow.plans.maintenance import copy_tables
from afterglow.scratch import workspace
from afterglow.sources.logs import LogSource, LogTables
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import (
    APP_KEY,
    APPLICATIONS,
    CONFIGS,
    EXECUTORS,
    JOBS,
    SQL_EXECUTIONS,
    STAGES,
    TASKS,
    Table,
)
from afterglow.warehouse.catalog import Warehouse

_DEFAULT_EXTRACTION = Extraction()


def load_table(
    logs: LogSource,
    warehouse: Warehouse,
    table: Table,
    scope: Scope = FULL_SCOPE,
    extraction: Extraction = _DEFAULT_EXTRACTION,
) -> DataFrame:
    """Upsert the logs in ``scope`` into ``table``, parsing only the event types it needs.

    Returns the rows that were written.
    """
    fields = extraction.fields([table])
    with logs.parse(logs.pick(scope), fields, extraction.config_policy) as (
        files,
        events,
    ):
        return warehouse.upsert(
            table, extraction.rows(table, events, identify(files, events))
        )


def load_applications(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the application table: identifiers, duration, status and executor resources."""
    return _load_and_read(spark, source, scope, warehouse, APPLICATIONS)


def load_jobs(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the job table: each job's timing, status and stage count."""
    return _load_and_read(spark, source, scope, warehouse, JOBS)


def load_stages(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the stage table without parsing tasks: each stage's job, timing, status and I/O."""
    return _load_and_read(spark, source, scope, warehouse, STAGES).drop(
        *TASK_STATISTICS
    )


def load_stage_task_stats(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the stage table with task statistics and return percentiles, skew and peak memory."""
    extraction = Extraction(task_statistics=True)
    stages = _load_and_read(spark, source, scope, warehouse, STAGES, extraction)
    return stages.select(*STAGES.key, *TASK_STATISTICS)


def load_executors(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the executor table: each executor's host, resources and lifetime."""
    return _load_and_read(spark, source, scope, warehouse, EXECUTORS)


def load_sql_executions(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the SQL execution table and return each execution's text, plan, timing and status."""
    return _load_and_read(spark, source, scope, warehouse, SQL_EXECUTIONS).drop(
        "job_ids"
    )


def load_sql_job_links(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the SQL execution table and return each execution's job IDs and job count."""
    executions = _load_and_read(spark, source, scope, warehouse, SQL_EXECUTIONS)
    job_count = F.json_array_length("job_ids").alias("job_count")
    return executions.select(*SQL_EXECUTIONS.key, "job_ids", job_count)


def load_configs(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
    policy: ConfigPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load the config table, filtered, redacted and truncated according to ``policy``."""
    extraction = Extraction(config_policy=policy)
    return _load_and_read(spark, source, scope, warehouse, CONFIGS, extraction)


def load_tasks(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Load the optional task table: each task's timing, status and I/O."""
    return _load_and_read(
        spark, source, scope, warehouse, TASKS, Extraction(task_table=True)
    )


def upsert_applications(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run an upsert of the logs against a temporary copy of the application table.

    Returns the full table after the upsert. ``merge_action`` indicates whether a row replaced
    existing rows ('updated'), is new ('inserted') or was not touched ('kept').
    """
    temp_warehouse = copy_tables(source, Warehouse.temporary(spark), [APPLICATIONS])
    upserted = load_table(LogTables(spark, source), temp_warehouse, APPLICATIONS)
    existing_counts = read_table(spark, source, APPLICATIONS).groupBy(*APP_KEY).count()
    action = F.when(F.isnull("count"), "inserted").otherwise("updated").alias("action")
    actions = upserted.join(existing_counts, list(APP_KEY), "left").select(
        *APP_KEY, action
    )
    return skew_aware_join(
        temp_warehouse.read(APPLICATIONS), actions, APP_KEY, "left"
    ).select(
        *APP_KEY,
        "app_name",
        "app_user",
        "start_time",
        "end_time",
        fill_null("action", "kept").alias("merge_action"),
    )


def _load_and_read(
    spark: SparkSession,
    source: Source,
    scope: Scope,
    warehouse: Warehouse | None,
    table: Table,
    extraction: Extraction = _DEFAULT_EXTRACTION,
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(spark)
    with workspace(spark):
        load_table(LogTables(spark, source), warehouse, table, scope, extraction)
    return scope.apply(warehouse.read(table)).select(*table.key, *table.attributes)
