"""Runtime regressions, failure streaks and persistent skew in recurring applications."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.defaults import SKEW_THRESHOLD
from afterglow.functions.numbers import elapsed
from afterglow.operators.joins import skew_aware_join
from afterglow.operators.latest import latest_per_key
from afterglow.operators.ranking import (
    ascending,
    add_row_numbers,
    with_preceding_values,
)
from afterglow.scratch import materialize
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, APPLICATIONS, STAGES

# The runs of a recurring application share a cluster and a name.
SERIES_KEY = ("cluster_name", "app_name")
RUN_ORDER = ("start_time", "dt", "app_id")


def read_series_runs(spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
    """Read the latest record per application, including history before ``scope``.

    Records without a name or start time are dropped because they cannot be ordered in a series.
    """
    apps = latest_per_key(
        read_table(spark, source, APPLICATIONS, scope.with_history()), APP_KEY
    )
    return apps.filter("app_name IS NOT NULL AND start_time IS NOT NULL")


def runtime_regressions(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    baseline_runs: int = 10,
    min_baseline_runs: int = 5,
    factor: float = 2.0,
) -> DataFrame:
    """Find finished runs that took over ``factor`` times the rolling median of preceding runs."""
    finished = read_series_runs(spark, source, scope).filter(
        "status = 'FINISHED' AND duration_ms > 0"
    )
    runs = materialize(
        finished.select(*APP_KEY, "app_name", "start_time", "duration_ms"), "runs"
    )
    order = ascending(*RUN_ORDER)
    duration = F.col("duration_ms")
    baseline = F.col("baseline_ms")
    return (
        scope.apply(
            with_preceding_values(
                runs, SERIES_KEY, order, duration, baseline_runs, "earlier"
            )
        )
        .select(
            *APP_KEY,
            "app_name",
            "duration_ms",
            F.array_size("earlier").alias("baseline_runs"),
            _median(F.col("earlier")).alias("baseline_ms"),
        )
        .filter(
            (F.col("baseline_runs") >= min_baseline_runs)
            & (duration > factor * baseline)
        )
        .withColumn("slowdown", duration / baseline)
    )


def failure_streaks(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    min_failures: int = 2,
) -> DataFrame:
    """Find streaks of consecutive failures per recurring application, with their recovery time.

    ``dt`` is the date of the streak's last failure. ``recovered_at`` is null for ongoing streaks.
    """
    completed = read_series_runs(spark, source, scope).filter(
        "status IN ('FINISHED', 'FAILED')"
    )
    runs = materialize(
        completed.select(*APP_KEY, "app_name", "start_time", "status"), "runs"
    )
    runs = materialize(
        add_row_numbers(runs, SERIES_KEY, ascending(*RUN_ORDER), "place"), "runs"
    )
    runs = add_row_numbers(
        runs, [*SERIES_KEY, "status"], ascending("place"), "place_in_status"
    )

    # Gaps and islands: a streak's failures and the success that ends it have the same number of
    # preceding successes.
    is_failed = F.col("status") == "FAILED"
    status_rank = F.col("place_in_status")
    prior_successes = F.when(is_failed, F.col("place") - status_rank).otherwise(
        status_rank - 1
    )
    failed_run = F.when(is_failed, F.struct(*RUN_ORDER))
    streaks = runs.groupBy(*SERIES_KEY, prior_successes).agg(
        F.count_if(is_failed).alias("failures"),
        F.min(failed_run).alias("first"),
        F.max(failed_run).alias("last"),
        F.max(F.when(~is_failed, F.col("start_time"))).alias("recovered_at"),
    )
    return scope.apply(
        streaks.filter(F.col("failures") >= max(min_failures, 1)).select(
            *SERIES_KEY,
            "last.dt",
            F.col("first.app_id").alias("first_app_id"),
            F.col("last.app_id").alias("last_app_id"),
            "failures",
            F.col("first.start_time").alias("failing_since"),
            "recovered_at",
        )
    )


def chronic_skew(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    min_skewed_runs: int = 2,
) -> DataFrame:
    """Find stages that are skewed in multiple runs of a recurring application.

    Stages are matched across runs by name, which is the call site. ``waiting_ms`` sums the maximum
    minus the median task duration over the skewed stages, estimating the time a fix could save.
    """
    is_skewed = F.col("skew_factor") > SKEW_THRESHOLD
    skew_delay_ms = F.when(is_skewed, elapsed("task_duration_p50", "task_duration_max"))
    stage_cols = ("stage_name", "task_duration_p50", "task_duration_max", "skew_factor")
    stages = read_table(spark, source, STAGES, scope).select(
        *STAGES.key, "create_time", *stage_cols
    )
    skew_per_run = (
        latest_per_key(stages, STAGES.key)
        .filter("skew_factor > 0 AND stage_name IS NOT NULL")
        .groupBy(*APP_KEY, "stage_name")
        .agg(
            F.max("skew_factor").alias("skew_factor"),
            F.sum(skew_delay_ms).alias("waited"),
        )
    )
    apps = latest_per_key(read_table(spark, source, APPLICATIONS, scope), APP_KEY)
    return (
        skew_aware_join(skew_per_run, apps.filter("app_name IS NOT NULL"), APP_KEY)
        .groupBy(*SERIES_KEY, "stage_name")
        .agg(
            F.count("*").alias("measured_runs"),
            F.count_if(is_skewed).alias("skewed_runs"),
            F.max("skew_factor").alias("max_skew_factor"),
            F.sum("waited").alias("waiting_ms"),
        )
        .filter(F.col("skewed_runs") >= min_skewed_runs)
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    count = F.array_size(values)
    lower_index = F.shiftright(count - 1, 1)
    upper_index = F.shiftright(count, 1)
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2
