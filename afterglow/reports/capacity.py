"""Capacity reports on core and memory allocation by application, user and cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import alias_columns, fill_null
from afterglow.functions.dates import millis_to_date_str
from afterglow.functions.numbers import HOUR_MS, elapsed
from afterglow.operators.intervals import concurrency_over_time
from afterglow.operators.joins import skew_aware_join
from afterglow.operators.latest import latest_per_key
from afterglow.reports.league import top_n_per_day_and_cluster
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, APPLICATIONS, DAY_KEY, EXECUTORS


def executor_stats_by_app(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the top apps by executor count per day and cluster, with average executor size."""
    metrics = {
        "executor_count": F.count_distinct("executor_id"),
        "avg_cores_per_executor": F.avg("total_cores"),
        "avg_memory_mb_per_executor": F.avg("max_memory_mb"),
    }
    apps = (
        read_table(spark, source, EXECUTORS, scope)
        .groupBy(*APP_KEY)
        .agg(*alias_columns(metrics))
    )
    return top_n_per_day_and_cluster(
        apps, "executor_count", ("app_id", *metrics), limit
    )


def user_core_hours(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return allocated executor core-hours and memory GB-hours per day, cluster and user.

    Uses the latest record for each executor and application. An executor with an unknown start or
    end time is counted as open and excluded from the usage totals.
    """
    apps = latest_per_key(read_table(spark, source, APPLICATIONS, scope), APP_KEY)
    executors = read_table(spark, source, EXECUTORS, scope)
    lifetime_ms = elapsed("add_time", "held_until").cast("double")
    core_ms = F.sum(lifetime_ms * fill_null("total_cores", 0))
    memory_mb_ms = F.sum(lifetime_ms * fill_null("max_memory_mb", 0))
    return (
        _with_executor_end_time(
            executors, apps.select(*APP_KEY, "end_time", "app_user")
        )
        .groupBy(*DAY_KEY, "app_user")
        .agg(
            F.count("*").alias("executor_count"),
            F.count_if(F.isnull("add_time") | F.isnull("held_until")).alias(
                "open_executors"
            ),
            (core_ms / HOUR_MS).alias("core_hours"),
            (memory_mb_ms / HOUR_MS / 1024).alias("memory_gb_hours"),
        )
    )


def cluster_peak_cores(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return peak concurrent executor cores and the time of the peak per cluster and UTC day.

    Uses the latest record for each executor. Applications are partitioned by end date, however
    long they ran, so all of a cluster's date partitions are read regardless of the dates requested.
    """
    apps = read_table(spark, source, APPLICATIONS, scope.with_history())
    executors = read_table(spark, source, EXECUTORS, scope.with_history())
    app_end_times = apps.groupBy(*APP_KEY).agg(F.max("end_time").alias("end_time"))
    allocations = _with_executor_end_time(executors, app_end_times).filter(
        "total_cores > 0"
    )
    peaks = (
        concurrency_over_time(
            allocations,
            ["cluster_name"],
            "add_time",
            "held_until",
            F.col("total_cores"),
        )
        .filter("starts > 0")
        .groupBy("cluster_name", millis_to_date_str("instant").alias("dt"))
        .agg(
            F.sum("starts").alias("started_executors"),
            F.max("level").alias("peak_cores"),
            F.max_by("instant", F.struct("level", -F.col("instant"))).alias(
                "peak_time"
            ),
        )
    )
    return scope.apply(peaks).withColumnRenamed("dt", "start_day")


def _with_executor_end_time(executors: DataFrame, apps: DataFrame) -> DataFrame:
    """Deduplicate executors and add ``held_until``: the removal time, else the app's end time."""
    latest_executors = latest_per_key(executors, EXECUTORS.key)
    end_time = F.coalesce("remove_time", "end_time")
    return skew_aware_join(latest_executors, apps, APP_KEY, "left").withColumn(
        "held_until", end_time
    )
