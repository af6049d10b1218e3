"""Migration of an existing warehouse to tables that analysts can query from Hive."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from afterglow import storage
from afterglow.functions.dates import as_instant, validate_date
from afterglow.scratch import materialize_rows
from afterglow.session import run_concurrently
from afterglow.sources.tables import Source, read_table, table_path
from afterglow.tables import HISTORY_TABLES, Table
from afterglow.warehouse.catalog import Warehouse

SCRIPT_NAME = "declare_tables.hql"

_REPORT_SCHEMA = """table_name string, dt string, hive_columns string, row_count bigint, null_count bigint,
    first_written_us bigint, last_written_us bigint"""


class MigrationFailedError(RuntimeError):
    """Raised when a migrated partition does not match its source."""


def migrate_warehouse_for_hive(
    spark: SparkSession, source: Source, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Copy the history to ``warehouse`` with Hive types, verify it and return partition statistics.

    Also writes ``declare_tables.hql`` next to the tables, with DDL to register them in a metastore.
    Later loads can write to the same ``warehouse``. The source is not modified.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    if warehouse.location is None:
        raise ValueError("the converted warehouse needs a location")

    def migrate_table(table: Table) -> list[Row]:
        source_df = read_table(spark, source, table)
        expected = _compute_partition_checksums(source_df, table)
        warehouse.rewrite_days(
            table, lambda: (source_df, {stats.dt: stats.rows for stats in expected})
        )
        actual = _compute_partition_checksums(
            warehouse.read_days(table, (stats.dt for stats in expected)), table
        )
        if mismatched_days := {stats.dt for stats in set(expected) ^ set(actual)}:
            raise MigrationFailedError(
                f"{table.name} differs from its source on {sorted(mismatched_days)}"
            )
        return actual

    stats_by_table = run_concurrently(spark, HISTORY_TABLES, migrate_table)
    storage.write_text(
        spark, f"{warehouse.location}/{SCRIPT_NAME}", build_hive_ddl(warehouse)
    )
    rows = (
        (
            table.name,
            stats.dt,
            hive_columns(table),
            stats.rows,
            stats.nulls,
            stats.first_us,
            stats.last_us,
        )
        for table, partition_stats in stats_by_table.items()
        for stats in partition_stats
    )
    return materialize_rows(spark, rows, _REPORT_SCHEMA, "partitions")


def hive_columns(table: Table, quote: str = "") -> str:
    """Return the Hive column definitions for ``table``, excluding the partition column."""
    types = table.stored_types
    names = (name for name in types if name != "dt")
    return ", ".join(f"{quote}{name}{quote} {types[name].upper()}" for name in names)


def build_hive_ddl(warehouse: Warehouse) -> str:
    """Build idempotent Hive DDL that registers the history tables and their partitions."""
    statements = [f"CREATE DATABASE IF NOT EXISTS `{warehouse.database}`"]
    for table in HISTORY_TABLES:
        table_name = warehouse.name_of(table)
        statements.append(
            f"CREATE EXTERNAL TABLE IF NOT EXISTS {table_name} ({hive_columns(table, '`')})\n"
            f"COMMENT {_quote_literal(table.comment)}\n"
            "PARTITIONED BY (`dt` STRING) STORED AS PARQUET\n"
            f"LOCATION {_quote_literal(table_path(warehouse.location, table))}\n"
            "TBLPROPERTIES ('parquet.compression' = 'SNAPPY')"
        )
        if days := sorted(warehouse.days(table)):
            partition_specs = "".join(
                f"\nPARTITION (`dt` = '{validate_date(day)}')" for day in days
            )
            statements.append(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS{partition_specs}"
            )
    return "".join(f"{statement};\n\n" for statement in statements)


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace(";", "\\073")
    return f"'{escaped}'"


def _compute_partition_checksums(df: DataFrame, table: Table) -> list[Row]:
    """Return each partition's row and null counts, write time range and sum of row hashes."""
    (timestamp_col,) = (
        name for name, data_type in table.types.items() if data_type == "timestamp_ntz"
    )
    # xxhash64 skips nulls, so include a null flag for each column in the hash.
    null_flags = [F.isnull(name).cast("long") for name in table.columns]
    summary = df.groupBy("dt").agg(
        F.count("*").alias("rows"),
        F.sum(reduce(add, null_flags)).alias("nulls"),
        F.unix_micros(as_instant(F.min(timestamp_col))).alias("first_us"),
        F.unix_micros(as_instant(F.max(timestamp_col))).alias("last_us"),
        F.sum(F.xxhash64(*table.columns, *null_flags).cast("decimal(20, 0)")).alias(
            "checksum"
        ),
    )
    return summary.collect()
