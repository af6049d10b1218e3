"""Streaming jobs that ingest data into tables."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.operators.latest import latest_per_key
from afterglow.plans.daily_load import DEFAULT_OPTIONS, LoadOptions, load_files
from afterglow.scratch import materialized, workspace
from afterglow.sources.events import parse_lines
from afterglow.sources.listing import (
    FINISHED_LOGS,
    FileRules,
    select_by_modification_day,
)
from afterglow.sources.logs import LogTables
from afterglow.streaming.running import AVAILABLE_NOW, TriggerOptions, StreamRun
from afterglow.tables import APP_KEY, APPLICATIONS, LEDGER, LOG_FILES, LOG_LINES, Table
from afterglow.warehouse.catalog import Warehouse
from afterglow.warehouse.layout import count_rows_per_day


def stream_event_ingest(
    spark: SparkSession,
    source: str | PathLike,
    *,
    state_dir: str | PathLike | None = None,
    trigger_options: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Append events exactly once to ``<state_dir>/events`` and return counts by file and kind."""
    run = StreamRun(spark, state_dir, trigger_options)
    events_path = f"{run.folder}/events"
    events_df = (
        parse_lines(run.read(source, LOG_LINES))
        .filter("kind IS NOT NULL")
        .select("file_path", "line_no", "kind", F.col("line").alias("content"))
    )
    run.complete(events_df.writeStream.format("parquet").option("path", events_path))
    stored_df = spark.read.schema(events_df.schema).parquet(events_path)
    return stored_df.groupBy("file_path", "kind").agg(
        F.count("*").alias("event_count"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    )


def stream_log_load(
    spark: SparkSession,
    source: str | PathLike,
    *,
    state_dir: str | PathLike | None = None,
    trigger_options: TriggerOptions = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
    rules: FileRules = FINISHED_LOGS,
) -> DataFrame:
    """Incrementally load newly listed logs into all tables and return file counts by status.

    The collector must add a log to ``log_files`` only after its lines are in ``log_lines``. The
    resulting tables match those of a daily load, regardless of arrival order. A batch of new
    applications only appends files, so compact each partition once its day has ended.
    """
    warehouse = _prepare_target_warehouse(spark, warehouse, state_dir, LEDGER)
    run = StreamRun(spark, state_dir, trigger_options)
    logs = LogTables(spark, source)

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        with workspace(spark):
            load_files(logs, files_df, warehouse, options, one_of_many=True)

    listing_df = select_by_modification_day(run.read(source, LOG_FILES), rules)
    run.complete(listing_df.writeStream.foreachBatch(load_batch))
    by_status = warehouse.read(LEDGER).groupBy("cluster_name", "dt", "status")
    return by_status.agg(F.count_distinct("file_path").alias("file_count"))


def upsert_latest(warehouse: Warehouse, table: Table, rows: DataFrame) -> None:
    """Upsert ``rows`` into their date partitions, keeping the latest row per key.

    Upserts are idempotent and can be applied in any order.
    """
    with materialized(latest_per_key(rows, table.key), "batch") as incoming_df:

        def merge_latest() -> tuple[DataFrame, dict[str, int]]:
            existing_df = warehouse.read_days(table, count_rows_per_day(incoming_df))
            merged_df = latest_per_key(existing_df.unionByName(incoming_df), table.key)
            return merged_df, count_rows_per_day(merged_df)

        warehouse.rewrite_days(table, merge_latest)


def stream_application_upsert(
    spark: SparkSession,
    source: str | PathLike,
    *,
    state_dir: str | PathLike | None = None,
    trigger_options: TriggerOptions = AVAILABLE_NOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Upsert streamed loads and reloads into ``warehouse``, keeping the latest per application."""
    warehouse = _prepare_target_warehouse(spark, warehouse, state_dir, APPLICATIONS)
    run = StreamRun(spark, state_dir, trigger_options)
    writer = run.read(source, APPLICATIONS).writeStream
    run.complete(
        writer.foreachBatch(
            lambda rows, _: upsert_latest(warehouse, APPLICATIONS, rows)
        )
    )
    return warehouse.read(APPLICATIONS).select(
        *APP_KEY,
        "app_name",
        "app_user",
        "status",
        "start_time",
        "end_time",
        "duration_ms",
        "create_time",
    )


def _prepare_target_warehouse(
    spark: SparkSession,
    warehouse: Warehouse | None,
    state_dir: str | PathLike | None,
    table: Table,
) -> Warehouse:
    """Return the stream's target warehouse, ensuring ``table`` exists even if no batch arrives."""
    if state_dir is not None and warehouse is None:
        raise ValueError(
            "a stream that is to be resumed needs a lasting warehouse as well"
        )
    warehouse = warehouse or Warehouse.temporary(spark)
    warehouse.create(table)
    return warehouse
