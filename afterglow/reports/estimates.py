"""Approximate reports based on single-pass, fixed-memory sketches."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.entities.tasks import extract_task_timings
from afterglow.operators.joins import skew_aware_join, prune_by_keys
from afterglow.scratch import materialize
from afterglow.sources.tables import (
    FULL_SCOPE,
    Scope,
    Source,
    read_files,
    read_lines,
    read_table,
)
from afterglow.tables import APPLICATIONS, SQL_EXECUTIONS

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2 ** 15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15


def approx_task_percentiles(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Estimate task duration percentiles per cluster and day.

    The rank error is at most 0.05%. The task count and maximum duration are exact.
    """
    files = read_files(spark, source, scope)
    tasks = extract_task_timings(
        prune_by_keys(read_lines(spark, source), files, "file_path")
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    quantiles = F.approx_percentile(
        "duration_ms", list(percentiles.values()), QUANTILE_ACCURACY
    )
    estimates = (
        F.get("quantiles", index).alias(name) for index, name in enumerate(percentiles)
    )
    return (
        skew_aware_join(tasks.filter("duration_ms > 0"), files, ["file_path"])
        .groupBy("cluster_name", "dt")
        .agg(
            F.count("*").alias("task_count"),
            quantiles.alias("quantiles"),
            F.max("duration_ms").alias("max_ms"),
        )
        .select("cluster_name", "dt", "task_count", *estimates, "max_ms")
    )


def approx_weekly_active_users(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, days: int = 7
) -> DataFrame:
    """Estimate distinct users and application names over a trailing window, per cluster and day.

    Each day's sketch is built once and merged into every ``days``-day window that contains it.
    """
    rolling_counts = (
        read_table(spark, source, APPLICATIONS, scope.with_history(days - 1))
        .groupBy("cluster_name", "dt")
        .agg(
            F.count("*").alias("day_rows"),
            _build_hll_sketch("app_user").alias("users"),
            _build_hll_sketch("app_name").alias("names"),
        )
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(
            "cluster_name", F.date_add("dt", "days_later").cast("string").alias("dt")
        )
        .agg(
            F.sum("day_rows").alias("week_rows"),
            _estimate_distinct_count("users").alias("active_users"),
            _estimate_distinct_count("names").alias("active_app_names"),
            (F.min("days_later") == 0).alias("has_own_rows"),
        )
    )
    return scope.apply(rolling_counts.filter("has_own_rows").drop("has_own_rows"))


def approx_frequent_statements(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    min_share: float = 0.005
) -> DataFrame:
    """Find caching candidates: statements with at least ``min_share`` of a cluster's executions.

    Grouping by SQL text would shuffle every distinct statement. Instead, a frequent-items sketch
    over the text hashes selects a few candidates, with an error well below ``min_share``, and a
    second pass counts only those statements.
    """
    statements = (
        read_table(spark, source, SQL_EXECUTIONS, scope)
        .filter("sql_text IS NOT NULL")
        .select("cluster_name", "sql_text", F.xxhash64("sql_text").alias("text_hash"))
    )
    k = math.ceil(2 / min_share)
    top_k = F.call_function("approx_top_k", F.col("text_hash"), F.lit(k), F.lit(10 * k))
    candidates = materialize(
        statements.groupBy("cluster_name")
        .agg(F.count("*").alias("total"), top_k.alias("frequent"))
        .select("cluster_name", "total", F.explode("frequent.item").alias("text_hash")),
        "frequent",
    )
    return (
        skew_aware_join(statements, candidates, ["cluster_name", "text_hash"])
        .groupBy("cluster_name", "sql_text")
        .agg(F.count("*").alias("est_count"), F.max("total").alias("cluster_total"))
        .filter(F.col("est_count") / F.col("cluster_total") >= min_share)
    )


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Merge HLL sketches and estimate the distinct count.

    An unmerged sketch's estimate depends on insertion order, so a self-union forces a merge.
    """
    merged = F.hll_union_agg(sketch_col)
    return F.hll_sketch_estimate(F.hll_union(merged, merged))
