"""Efficiency reports on application idle time, executor utilization and wasted task time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.entities import executors
from afterglow.entities.tasks import task_duration, task_status, extract_task_timings
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import elapsed
from afterglow.operators.cumulative import with_running_total
from afterglow.operators.intervals import concurrency_over_time
from afterglow.operators.joins import skew_aware_join, prune_by_keys, union_all
from afterglow.operators.latest import latest_per_key
from afterglow.operators.ranking import with_preceding_values
from afterglow.scratch import materialize
from afterglow.sources.event_fields import (
    APPLICATION_END,
    EXECUTOR_ADDED,
    TASK_END,
    select_event_fields,
)
from afterglow.sources.events import decode, is_event_type
from afterglow.sources.tables import (
    FULL_SCOPE,
    Scope,
    Source,
    read_files,
    read_lines,
    read_table,
)
from afterglow.tables import APP_KEY, APPLICATIONS, DAY_KEY, JOBS, UNKNOWN

_EXECUTOR_KEY = ("file_path", "executor_id")


def app_idle_time(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return each completed application's idle time, during which none of its jobs were running.

    Jobs may overlap, so busy time is the length of the union of their intervals. Intervals are
    clipped to the application's lifetime, and a job with no end time runs until the application
    ends. Uses the latest record for each application and job.
    """
    apps = latest_per_key(read_table(spark, source, APPLICATIONS, scope), APP_KEY)
    apps = apps.filter("start_time > 0 AND end_time > start_time")
    apps = materialize(
        apps.select(*APP_KEY, "app_name", "start_time", "end_time"), "apps"
    )
    jobs = latest_per_key(read_table(spark, source, JOBS, scope), JOBS.key)
    intervals = (
        skew_aware_join(jobs.filter("submission_time IS NOT NULL"), apps, APP_KEY)
        .withColumn("from_time", F.greatest("submission_time", "start_time"))
        .withColumn("to_time", F.least("completion_time", "end_time"))
    )
    active_jobs = F.col("level")
    timestamp = F.col("instant")
    # Sum busy intervals by adding each end timestamp and subtracting each start timestamp.
    boundary = F.when(active_jobs == 0, timestamp).when(
        active_jobs == F.col("change"), -timestamp
    )
    activity = (
        concurrency_over_time(intervals, APP_KEY, "from_time", "to_time", F.lit(1))
        .groupBy(*APP_KEY)
        .agg(
            F.max(active_jobs).alias("peak_jobs"),
            F.sum(boundary.cast("decimal(20, 0)")).cast("bigint").alias("busy_ms"),
        )
    )
    lifetime_ms = elapsed("start_time", "end_time")
    idle_ms = lifetime_ms - fill_null("busy_ms", 0)
    return apps.join(activity, list(APP_KEY), "left").select(
        *APP_KEY,
        "app_name",
        fill_null("peak_jobs", 0).alias("peak_jobs"),
        lifetime_ms.alias("lifetime_ms"),
        idle_ms.alias("idle_ms"),
        (idle_ms / lifetime_ms).alias("idle_share"),
    )


def executor_utilization(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the fraction of allocated executor core time spent running tasks, per event log.

    Each executor-added event starts an allocation. It ends when that executor is next removed or
    added, falling back to the application's end time and then the latest timestamp in the log.
    Task time counts only while the executor is allocated and has a core available, so utilization
    is at most 1. Any excess, caused by missing events or clock skew, is reported as
    ``unplaced_task_ms``.
    """
    fields = {
        **select_event_fields([*executors.KINDS, APPLICATION_END]),
        **select_event_fields([TASK_END], "executor_id", "launch_time", "finish_time"),
    }
    events = materialize(decode(read_lines(spark, source, scope), fields), "events")
    tasks = events.filter(is_event_type(TASK_END) & (task_duration() > 0))
    deltas = [
        _intervals_to_deltas(
            _get_executor_lifetimes(events),
            "event_time",
            "until",
            F.col("total_cores"),
            "more_cores",
        ),
        _intervals_to_deltas(
            tasks, "launch_time", "finish_time", F.lit(1), "more_tasks"
        ),
    ]
    delta_sums = (
        F.sum(fill_null(name, 0)).alias(name) for name in ("more_cores", "more_tasks")
    )
    timeline = union_all(deltas).groupBy(*_EXECUTOR_KEY, "instant").agg(*delta_sums)
    for name in ("cores", "tasks"):
        timeline = with_running_total(
            materialize(timeline, name), _EXECUTOR_KEY, "instant", f"more_{name}"
        )
        timeline = timeline.withColumnRenamed("running_total", name).drop("grand_total")

    def integrate_deltas(delta: Column) -> Column:
        """Integrate a step function over time from its deltas, assuming it ends at 0."""
        return (-F.sum(F.col("instant").cast("decimal(19, 0)") * delta)).try_cast(
            "bigint"
        )

    prev_busy_cores = F.least(
        *(F.col(name) - F.col(f"more_{name}") for name in ("cores", "tasks"))
    )
    is_allocated = F.col("core_ms") > 0
    return (
        timeline.groupBy(*_EXECUTOR_KEY)
        .agg(
            integrate_deltas(F.col("more_cores")).alias("core_ms"),
            integrate_deltas(F.col("more_tasks")).alias("logged_ms"),
            integrate_deltas(F.least("cores", "tasks") - prev_busy_cores).alias(
                "task_ms"
            ),
        )
        .groupBy("file_path")
        .agg(
            F.count_if(is_allocated).alias("executor_count"),
            F.count_if(is_allocated & (F.col("task_ms") == 0)).alias(
                "unused_executors"
            ),
            F.sum("core_ms").alias("core_ms"),
            F.sum("task_ms").alias("task_ms"),
            F.sum(F.col("logged_ms") - F.col("task_ms")).alias("unplaced_task_ms"),
        )
        .withColumn("utilization", F.try_divide("task_ms", "core_ms"))
    )


def _get_executor_lifetimes(events: DataFrame) -> DataFrame:
    """Return executor allocations with positive cores and duration; ``until`` is the end time."""
    end_line = F.when(
        is_event_type(APPLICATION_END) & F.isnotnull("event_time"), F.col("line_no")
    )
    max_timestamp = F.max(F.greatest("event_time", "finish_time"))
    end_times = events.groupBy("file_path").agg(
        F.coalesce(F.max_by("event_time", end_line), max_timestamp).alias("end_time")
    )
    executor_events = events.filter(is_event_type(*executors.KINDS)).dropna(
        subset=["executor_id", "event_time"]
    )
    with_next_time = with_preceding_values(
        executor_events, _EXECUTOR_KEY, [F.desc("line_no")], "event_time", 1, "next"
    )
    return (
        skew_aware_join(
            with_next_time.filter(is_event_type(EXECUTOR_ADDED)),
            end_times,
            ["file_path"],
        )
        .withColumn("until", F.coalesce(F.get("next", 0), "end_time"))
        .filter("total_cores > 0 AND until > event_time")
    )


def _intervals_to_deltas(
    intervals: DataFrame, start_col: str, end_col: str, amount: Column, delta_col: str
) -> DataFrame:
    deltas = F.stack(F.lit(2), F.col(start_col), amount, F.col(end_col), -amount)
    return intervals.select(*_EXECUTOR_KEY, deltas.alias("instant", delta_col))


def wasted_task_time(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return time spent on failed and killed tasks per day, cluster, status and end reason."""
    files = read_files(spark, source, scope)
    lines = prune_by_keys(read_lines(spark, source), files, "file_path")
    status_cols = (
        task_status().alias("status"),
        fill_null("end_reason", UNKNOWN).alias("reason"),
    )
    log_totals = (
        extract_task_timings(lines, "end_reason", "failed", "killed")
        .groupBy("file_path", *status_cols)
        .agg(F.count("*").alias("tasks"), F.sum("duration_ms").alias("task_ms"))
        .filter("status != 'SUCCEEDED'")
    )
    return (
        skew_aware_join(log_totals, files, ["file_path"])
        .groupBy(*DAY_KEY, "status", "reason")
        .agg(
            F.count("*").alias("log_count"),
            F.sum("tasks").alias("task_count"),
            F.sum("task_ms").alias("wasted_ms"),
        )
    )
