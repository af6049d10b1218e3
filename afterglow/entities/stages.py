"""Extract the last completed attempt of each stage, with optional task distribution statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.entities.jobs import completion_status
from afterglow.entities.order import last_event, last_line_no
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import elapsed, rounded_ratio, safe_int_count
from afterglow.operators.cumulative import percentiles_from_counts
from afterglow.operators.joins import skew_aware_join, union_all
from afterglow.scratch import materialize
from afterglow.sources.event_fields import (
    JOB_START,
    STAGE_COMPLETED,
    STAGE_COUNTERS,
    STAGE_SUBMITTED,
    TASK_END,
)
from afterglow.sources.events import is_event_type

KINDS = (STAGE_SUBMITTED, STAGE_COMPLETED, JOB_START)
STAGE_KEY = ("file_path", "stage_id")
ATTEMPT_KEY = (*STAGE_KEY, "attempt_id")

# Stage-level task statistics columns, and the task fields they are computed from.
TASK_STATISTICS = (
    "task_duration_p50",
    "task_duration_p75",
    "task_duration_p95",
    "task_duration_max",
    "skew_factor",
    "input_skew_factor",
    "peak_memory_max",
)
TASK_FIELDS = (
    "stage_id",
    "attempt_id",
    "launch_time",
    "finish_time",
    "input_bytes",
    "peak_memory",
)


def stages(events: DataFrame, with_task_statistics: bool = False) -> DataFrame:
    """Return one row per log and completed stage. Task statistics are 0 if no tasks were read."""
    runs = _get_latest_completed_runs(events)
    statistics = [F.lit(0).alias(name) for name in TASK_STATISTICS]
    if with_task_statistics:
        runs = materialize(runs, "stage-runs")
        runs = runs.join(
            _compute_task_statistics(events, runs), list(STAGE_KEY), "left"
        )
        statistics = [fill_null(name, 0).alias(name) for name in TASK_STATISTICS]
    return runs.select(
        *STAGE_KEY,
        fill_null("job.job_id", -1).alias("job_id"),
        F.coalesce("opening.stage_name", F.concat(F.lit("Stage "), "stage_id")).alias(
            "stage_name"
        ),
        "opening.submission_time",
        "closing.completion_time",
        elapsed("opening.submission_time", "closing.completion_time").alias(
            "duration_ms"
        ),
        completion_status("closing.failed").alias("status"),
        *(f"closing.{counter}" for counter in STAGE_COUNTERS),
        safe_int_count("opening.num_tasks").alias("num_tasks"),
        safe_int_count("closing.num_failed_tasks").alias("num_failed_tasks"),
        *statistics,
    )


def _get_latest_completed_runs(events: DataFrame) -> DataFrame:
    """Return the start event, end event and job of each stage's last completed run.

    The same attempt may complete more than once. Its last run then begins after the previous
    completion, ``previous_end``. A run with no submission event falls back to its completion event.
    """
    is_completed = is_event_type(STAGE_COMPLETED)
    last_completions = (
        events.filter(is_completed & F.isnotnull("stage_id"))
        .groupBy(*STAGE_KEY)
        .agg(
            F.max_by("attempt_id", "line_no").alias("attempt_id"),
            F.max("line_no").alias("end"),
        )
    )
    lifecycle_events = events.filter(is_event_type(STAGE_SUBMITTED, STAGE_COMPLETED))
    last_attempt_events = skew_aware_join(
        lifecycle_events, last_completions, ATTEMPT_KEY
    )
    job_stages = events.filter(is_event_type(JOB_START) & F.isnotnull("job_id")).select(
        "file_path",
        "line_no",
        "kind",
        "job_id",
        F.explode("stage_ids").alias("stage_id"),
    )
    start_fields = ("stage_name", "submission_time", "num_tasks")
    end_fields = ("attempt_id", "completion_time", "num_failed_tasks", *STAGE_COUNTERS)
    submitted = F.when(_is_after_previous_end("submitted.line_no"), F.col("submitted"))
    return (
        union_all(
            [last_attempt_events.filter(F.col("line_no") <= F.col("end")), job_stages]
        )
        .groupBy(*STAGE_KEY)
        .agg(
            last_event(is_event_type(STAGE_SUBMITTED), *start_fields).alias(
                "submitted"
            ),
            last_event(is_completed, *start_fields).alias("recalled"),
            last_event(
                is_completed, *end_fields, failed=F.isnotnull("failure_reason")
            ).alias("closing"),
            last_line_no(is_completed & (F.col("line_no") < F.col("end"))).alias(
                "previous_end"
            ),
            last_event(is_event_type(JOB_START), "job_id").alias("job"),
        )
        .filter("closing IS NOT NULL")
        .withColumn("opening", F.coalesce(submitted, "recalled"))
        .drop("submitted", "recalled")
    )


def _is_after_previous_end(line_no: str) -> Column:
    return F.isnull("previous_end") | (F.col(line_no) > F.col("previous_end"))


def _compute_task_statistics(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute percentiles, skew and peak memory for tasks that ended in each stage's last run.

    Tasks with zero duration or input are excluded from that metric's distribution as uninformative.
    Task events are the largest input, so they are scanned once and reduced to value counts.
    """
    bounds = runs.select(
        *STAGE_KEY,
        "closing.attempt_id",
        "previous_end",
        F.col("closing.line_no").alias("end"),
    )
    duration = F.try_subtract(fill_null("finish_time", 0), fill_null("launch_time", 0))
    tasks = (
        skew_aware_join(events.filter(is_event_type(TASK_END)), bounds, ATTEMPT_KEY)
        .filter(_is_after_previous_end("line_no") & (F.col("line_no") < F.col("end")))
        .withColumn("duration", duration)
    )
    metrics = ["duration", "input_bytes"]
    metric_values = tasks.unpivot(
        [*STAGE_KEY, "peak_memory"], metrics, "measure", "amount"
    )
    value_counts = metric_values.groupBy(*STAGE_KEY, "measure", "amount").agg(
        F.count("*").alias("count"), F.max("peak_memory").alias("peak_memory")
    )
    value_counts = materialize(value_counts, "task-tally")
    positive_value_counts = value_counts.filter("amount > 0")
    percentiles = {"p50": 50, "p75": 75, "p95": 95}
    distributions = percentiles_from_counts(
        positive_value_counts, [*STAGE_KEY, "measure"], "amount", percentiles
    )
    distributions = distributions.withColumn("skew", rounded_ratio("max_value", "p50"))

    def get_statistic(metric: str, statistic: str) -> Column:
        return F.max(F.when(F.col("measure") == metric, F.col(statistic)))

    return (
        union_all([distributions, value_counts.select(*STAGE_KEY, "peak_memory")])
        .groupBy(*STAGE_KEY)
        .agg(
            *(
                get_statistic("duration", name).alias(f"task_duration_{name}")
                for name in percentiles
            ),
            get_statistic("duration", "max_value").alias("task_duration_max"),
            get_statistic("duration", "skew").alias("skew_factor"),
            get_statistic("input_bytes", "skew").alias("input_skew_factor"),
            F.max("peak_memory").alias("peak_memory_max"),
        )
    )
