"""Table lineage and usage, limited to what can be inferred from the collected SQL statements."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import with_pushdown_barrier
from afterglow.functions.sql_text import (
    extract_insert_target,
    extract_source_tables,
    extract_table_references,
)
from afterglow.operators.nearest_roots import find_nearest_roots
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, SQL_EXECUTIONS


def extract_lineage_edges(executions: DataFrame) -> DataFrame:
    """Return one row per (``source_table``, ``target_table``) pair of each successful INSERT."""
    lowercase_sql = F.lower("sql_text")
    return (
        executions.filter("status = 'SUCCEEDED'")
        .withColumn("target_table", extract_insert_target(lowercase_sql))
        .filter("target_table != ''")
        .withColumn("source_table", F.explode(extract_source_tables(lowercase_sql)))
        .filter("source_table != target_table")
    )


def table_lineage_depth(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count the INSERT hops from each table to its nearest root (a table with no upstream)."""
    lineage = extract_lineage_edges(read_table(spark, source, SQL_EXECUTIONS, scope))
    edges = lineage.withColumnsRenamed(
        {"source_table": "parent", "target_table": "node"}
    )
    return find_nearest_roots(edges).withColumnsRenamed(
        {"node": "table_name", "root": "nearest_root"}
    )


def table_usage(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count successful reads and writes per table, and flag tables that are never read.

    A table that is written but never read suggests a job that could be retired. A statement that
    reads and writes the same table counts only as a write. To avoid false positives, any other
    reference to a known table name counts as a read, wherever it appears in the statement.
    """

    def has_role(*roles: str) -> Column:
        table_refs = F.filter(
            "mentions", lambda ref: ref["name"] == F.col("table_name")
        )
        return F.arrays_overlap(table_refs.role, F.lit(list(roles)))

    is_write = F.col("written")
    is_read = ~F.col("written")
    return (
        read_table(spark, source, SQL_EXECUTIONS, scope)
        .filter("status = 'SUCCEEDED'")
        .select(
            *APP_KEY,
            with_pushdown_barrier(extract_table_references("sql_text")).alias(
                "mentions"
            )
        )
        .withColumn("table_name", F.explode(F.array_distinct("mentions.name")))
        .filter(has_role("write", "read", "bare"))
        .withColumns(
            {"written": has_role("write"), "is_table": has_role("write", "read")}
        )
        .groupBy("table_name")
        .agg(
            F.count_if(is_write).alias("writes"),
            F.count_if(is_read).alias("reads"),
            F.count_distinct(F.when(is_read, F.struct(*APP_KEY))).alias("reading_apps"),
            F.max(F.when(is_write, F.col("dt"))).alias("last_written_dt"),
            F.max(F.when(is_read, F.col("dt"))).alias("last_read_dt"),
            F.every(is_write).alias("never_read"),
            F.bool_or("is_table").alias("is_table"),
        )
        .filter("is_table")
        .drop("is_table")
    )
