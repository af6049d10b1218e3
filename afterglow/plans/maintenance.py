"""Warehouse initialization, compaction and deduplication after repeated loads."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.operators.joins import union_all
from afterglow.operators.latest import deduplicate_on_days
from afterglow.scratch import materialize_rows
from afterglow.session import run_concurrently
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, has_table, read_table
from afterglow.tables import (
    APPLICATIONS,
    ENTITY_TABLES,
    HISTORY_TABLES,
    WAREHOUSE_TABLES,
    Table,
)
from afterglow.warehouse.catalog import Warehouse
from afterglow.warehouse.views import VIEWS

# Each write task also sorts the duplicates it drops. To keep that sort small, a partition is
# deduplicated beforehand if it exceeds this duplicate ratio or this row count for a single key.
MAX_DUPLICATE_RATIO = 0.05
MAX_COPIES = 1000


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create any missing tables and update the views."""
    run_concurrently(warehouse.spark, WAREHOUSE_TABLES, warehouse.create)
    run_concurrently(warehouse.spark, VIEWS, warehouse.create_view)


def copy_tables(
    source: Source, warehouse: Warehouse, tables: Iterable[Table]
) -> Warehouse:
    """Copy the ``tables`` that exist in ``source`` unchanged, overwriting matching partitions."""
    spark = warehouse.spark

    def copy_table(table: Table) -> None:
        if has_table(spark, source, table):
            warehouse.replace_days(table, read_table(spark, source, table))

    run_concurrently(spark, tables, copy_table)
    return warehouse


def compact(
    source: Source,
    warehouse: Warehouse,
    tables: Iterable[Table],
    scope: Scope = FULL_SCOPE,
) -> list[tuple[Table, str, int, int]]:
    """Compact the partitions in ``scope`` into a few large files, keeping the latest row per key.

    To compact in place, pass the warehouse as its own ``source``. Returns the row counts before and
    after for each table and day, computed from the key columns alone. Full rows are shuffled only
    once, directly to the write tasks, unless their partition exceeds the duplicate thresholds.
    """
    if scope.cluster is not None:
        raise ValueError("a day is rewritten as a whole, for all of its clusters")
    partition_stats = []

    def prepare_rewrite(table: Table) -> tuple[DataFrame, dict[str, int]]:
        source_df = read_table(warehouse.spark, source, table, scope)
        key_counts = source_df.groupBy(*table.key).count()
        day_stats = (
            key_counts.groupBy("dt")
            .agg(F.sum("count"), F.count("*"), F.max("count"))
            .collect()
        )
        partition_stats.extend(
            [(table, day, before, after) for day, before, after, _ in day_stats]
        )
        days_to_dedup = [
            day
            for day, before, after, max_rows_per_key in day_stats
            if before - after > MAX_DUPLICATE_RATIO * after
            or max_rows_per_key > MAX_COPIES
        ]
        return deduplicate_on_days(source_df, table.key, days_to_dedup), {
            day: after for day, _, after, _ in day_stats
        }

    def compact_table(table: Table) -> None:
        warehouse.rewrite_days(table, lambda: prepare_rewrite(table), newest_only=True)

    run_concurrently(warehouse.spark, tables, compact_table)
    return partition_stats


def compare_row_counts(
    before: Source, after: Warehouse, tables: Sequence[Table]
) -> DataFrame:
    """Return the row counts in ``before`` and ``after`` for each table and day."""
    sources = {"rows_before": before, "rows_after": after}
    tagged_df = union_all(
        read_table(after.spark, source, table).select(
            F.lit(table.name).alias("table_name"), "dt", F.lit(True).alias(label)
        )
        for table in tables
        for label, source in sources.items()
    )
    return tagged_df.groupBy("table_name", "dt").agg(
        *(F.count(label).alias(label) for label in sources)
    )


def create_warehouse(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create all tables and views, backfill the history, and return row and day counts for each."""
    warehouse = warehouse or Warehouse.temporary(spark)
    initialize_warehouse(warehouse)
    copy_tables(source, warehouse, HISTORY_TABLES)
    # Add a placeholder row with a null dt to each relation so that empty ones are reported too.
    placeholder_df = spark.sql("SELECT CAST(NULL AS string) AS dt")
    relation_dfs = (
        spark.table(warehouse.name_of(relation))
        .select("dt")
        .union(placeholder_df)
        .withColumns(
            {"object_name": F.lit(relation.name), "object_type": F.lit(object_type)}
        )
        for object_type, relations in {"table": WAREHOUSE_TABLES, "view": VIEWS}.items()
        for relation in relations
    )
    return (
        union_all(relation_dfs)
        .groupBy("object_name", "object_type")
        .agg(
            F.count("dt").alias("row_count"), F.count_distinct("dt").alias("day_count")
        )
    )


def dedup_application_partitions(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run in-place deduplication on a copy of the application table, and return the result."""
    temp_warehouse = copy_tables(source, Warehouse.temporary(spark), [APPLICATIONS])
    compact(temp_warehouse, temp_warehouse, [APPLICATIONS])
    deduplicated_df = temp_warehouse.read(APPLICATIONS)
    return deduplicated_df.select(
        *APPLICATIONS.key, *APPLICATIONS.attributes, "create_time"
    )


def compact_partitions(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write compacted copies of the entity tables, and return row and file counts per partition."""
    warehouse = warehouse or Warehouse.temporary(spark)
    partition_stats = compact(source, warehouse, ENTITY_TABLES)

    def count_files_per_partition(table: Table) -> Counter:
        return Counter(
            path.split("/")[-2] for path in warehouse.read(table).inputFiles()
        )

    file_counts = run_concurrently(spark, ENTITY_TABLES, count_files_per_partition)
    rows = (
        (table.name, day, before, after, file_counts[table][f"dt={day}"])
        for table, day, before, after in partition_stats
    )
    schema = "table_name string, dt string, rows_before bigint, rows_after bigint, file_count int"
    return materialize_rows(spark, rows, schema, "partitions")
