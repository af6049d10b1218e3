"""Stage, application and host metrics derived from task events in the raw logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.defaults import SKEW_THRESHOLD
from afterglow.entities.stages import ATTEMPT_KEY
from afterglow.entities.tasks import shuffle_read_bytes, extract_task_timings
from afterglow.functions.numbers import safe_ratio
from afterglow.operators.cumulative import exact_percentiles, lower_rank
from afterglow.operators.joins import skew_aware_join
from afterglow.scratch import materialize
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_lines


def task_duration_percentiles(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute exact task duration percentiles per log, using the lower of two adjacent values."""
    tasks = extract_task_timings(read_lines(spark, source, scope))
    tasks = tasks.dropna(subset=["launch_time", "finish_time"])
    percentiles = {"p50_ms": 50, "p75_ms": 75, "p95_ms": 95}
    duration_stats = exact_percentiles(
        tasks, ["file_path"], "duration_ms", percentiles, lower_rank
    )
    return duration_stats.withColumnsRenamed(
        {"value_count": "task_count", "max_value": "max_ms"}
    )


def stage_io_from_tasks(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate task metrics into I/O, throughput and GC time per stage attempt.

    Useful for logs whose stage events have no totals, and for attempts that never completed.
    """
    read_fields = ("input_bytes", "remote_read_bytes", "local_read_bytes")
    fields = (
        "stage_id",
        "attempt_id",
        *read_fields,
        "output_bytes",
        "shuffle_write_bytes",
        "gc_time",
    )
    bytes_read = F.col("input_bytes") + F.col("shuffle_read_bytes")
    return (
        extract_task_timings(read_lines(spark, source, scope), *fields)
        .filter("stage_id IS NOT NULL")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.count("*").alias("task_count"),
            F.sum("duration_ms").alias("task_ms"),
            F.sum("input_bytes").alias("input_bytes"),
            F.sum("output_bytes").alias("output_bytes"),
            F.sum(shuffle_read_bytes()).alias("shuffle_read_bytes"),
            F.sum("shuffle_write_bytes").alias("shuffle_write_bytes"),
            F.sum("gc_time").alias("gc_ms"),
        )
        .withColumn("attempt_id", F.col("attempt_id").try_cast("int"))
        .withColumn("read_bytes_per_ms", safe_ratio(bytes_read, "task_ms"))
        .withColumn("gc_share", safe_ratio("gc_ms", "task_ms"))
    )


def slow_hosts(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    straggler_above: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Summarize task slowdown per host, relative to each stage attempt's median task duration."""
    tasks = materialize(
        extract_task_timings(
            read_lines(spark, source, scope), "stage_id", "attempt_id", "host", "failed"
        )
        .filter("stage_id IS NOT NULL AND host IS NOT NULL AND duration_ms > 0")
        .select(*ATTEMPT_KEY, "host", "failed", "duration_ms"),
        "tasks",
    )
    medians = exact_percentiles(tasks, ATTEMPT_KEY, "duration_ms", {"median_ms": 50})
    slowdown = F.col("duration_ms") / F.col("median_ms")
    return (
        skew_aware_join(tasks, medians, ATTEMPT_KEY)
        .groupBy("host")
        .agg(
            F.count("*").alias("task_count"),
            F.count_if("failed").alias("failed_count"),
            F.count_if(slowdown > straggler_above).alias("straggler_count"),
            F.avg(slowdown).alias("avg_slowdown"),
            F.count_distinct("file_path").alias("log_count"),
        )
    )
