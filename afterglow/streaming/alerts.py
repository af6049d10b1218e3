"""Streaming alerts that are raised, updated and retracted as data arrives."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.defaults import SKEW_THRESHOLD
from afterglow.entities.stages import ATTEMPT_KEY
from afterglow.entities.tasks import task_duration
from afterglow.functions.columns import count_status
from afterglow.operators.cumulative import exact_percentiles
from afterglow.operators.joins import skew_aware_join
from afterglow.operators.latest import latest_per_key
from afterglow.sources.event_fields import (
    STAGE_COMPLETED,
    TASK_END,
    select_event_fields,
)
from afterglow.sources.events import decode, is_event_type
from afterglow.streaming.live_view import IncrementalView
from afterglow.streaming.running import AVAILABLE_NOW, TriggerOptions, StreamRun
from afterglow.tables import DAY_KEY, FILE_KEY, LEDGER, LOG_LINES


def _extract_attempt_events(lines: DataFrame) -> DataFrame:
    """Extract stage completions and tasks with a positive duration.

    All events are retained because a late-arriving completion can invalidate any task.
    """
    fields = ["stage_id", "attempt_id", "launch_time", "finish_time"]
    events = decode(lines, select_event_fields([STAGE_COMPLETED, TASK_END], *fields))
    facts = events.select(
        *ATTEMPT_KEY,
        "line_no",
        is_event_type(STAGE_COMPLETED).alias("is_completion"),
        task_duration().alias("duration_ms"),
    )
    return facts.filter("stage_id IS NOT NULL AND (is_completion OR duration_ms > 0)")


def _compute_attempt_skew(facts: DataFrame) -> DataFrame:
    """Compute task duration statistics for each completed stage attempt.

    Attempts without tasks still get a row, so that any earlier result is overwritten.
    """
    completion_line = F.min("line_no").alias("done_at")
    completions = (
        facts.filter("is_completion").groupBy(*ATTEMPT_KEY).agg(completion_line)
    )
    tasks = skew_aware_join(facts.filter("NOT is_completion"), completions, ATTEMPT_KEY)
    valid_tasks = tasks.filter("line_no < done_at")
    duration_stats = exact_percentiles(
        valid_tasks, ATTEMPT_KEY, "duration_ms", {"p50_ms": 50}
    )
    return completions.join(duration_stats, list(ATTEMPT_KEY), "left").drop("done_at")


ATTEMPT_SKEW_VIEW = IncrementalView(
    ATTEMPT_KEY, _extract_attempt_events, lambda facts: facts, _compute_attempt_skew
)


def stream_skew_alerts(
    spark: SparkSession,
    source: str | PathLike,
    *,
    state_dir: str | PathLike | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    skew_threshold: float = SKEW_THRESHOLD,
) -> DataFrame:
    """Track task duration skew per completed stage attempt and return those above the threshold."""
    run = StreamRun(spark, state_dir, pace)
    duration_stats = ATTEMPT_SKEW_VIEW.maintain(run.read(source, LOG_LINES), run)
    return (
        duration_stats.withColumnsRenamed(
            {"value_count": "task_count", "max_value": "max_ms"}
        )
        .withColumn("attempt_id", F.col("attempt_id").try_cast("int"))
        .withColumn("skew_factor", F.col("max_ms") / F.col("p50_ms"))
        .filter(F.col("skew_factor") > skew_threshold)
    )


def _extract_load_attempts(ledger: DataFrame) -> DataFrame:
    """Extract load attempts with a tiebreaker for equal timestamps: success first, then failure."""
    status = F.col("status")
    precedence = F.when(status == "SUCCESS", 2).when(status == "FAILED", 1).otherwise(0)
    return ledger.select(
        *FILE_KEY, "process_time", precedence.alias("precedence"), "status"
    )


def _get_latest_file_states(attempts: DataFrame) -> DataFrame:
    return latest_per_key(attempts, FILE_KEY, by=["process_time", "precedence"])


def _aggregate_daily_load_stats(states: DataFrame) -> DataFrame:
    return states.groupBy("cluster_name", "dt").agg(
        F.count("*").alias("total_files"),
        count_status("SUCCESS").alias("success_files"),
        count_status("FAILED").alias("failed_files"),
    )


LOAD_STATS_VIEW = IncrementalView(
    DAY_KEY,
    _extract_load_attempts,
    _get_latest_file_states,
    _aggregate_daily_load_stats,
)


def stream_parse_failure_alerts(
    spark: SparkSession,
    source: str | PathLike,
    *,
    state_dir: str | PathLike | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    max_failure_rate: float = 0.05,
) -> DataFrame:
    """Maintain daily file counts by latest status and flag days above ``max_failure_rate``."""
    run = StreamRun(spark, state_dir, pace)
    return (
        LOAD_STATS_VIEW.maintain(run.read(source, LEDGER), run)
        .withColumn("failure_rate", F.col("failed_files") / F.col("total_files"))
        .withColumn("alert", F.col("failure_rate") > max_failure_rate)
    )
