"""Jobs: a start paired with its end."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.entities.order import last_event, null_if_before
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import elapsed
from afterglow.sources.event_fields import JOB_END, JOB_START
from afterglow.sources.events import is_event_type

KINDS = (JOB_START, JOB_END)


def job_failed() -> Column:
    """Results are worded differently across versions. One that is missing counts as a success."""
    return fill_null(~F.col("job_result").rlike("(?i)succeed|success"), False)


def completion_status(failed: str) -> Column:
    """The status of something whose end tells if it ``failed``; without an end it is running."""
    return (
        F.when(F.isnull(failed), "RUNNING")
        .when(F.col(failed), "FAILED")
        .otherwise("SUCCEEDED")
    )


def jobs(events: DataFrame) -> DataFrame:
    """One row per log and started job. A restart forgets the earlier run and its end."""
    started = last_event(
        is_event_type(JOB_START), "submission_time", stages=F.array_size("stage_ids")
    )
    ended = last_event(is_event_type(JOB_END), "completion_time", failed=job_failed())
    return (
        events.filter(is_event_type(*KINDS) & F.isnotnull("job_id"))
        .groupBy("file_path", "job_id")
        .agg(started.alias("started"), ended.alias("ended"))
        .filter("started IS NOT NULL")
        .withColumn("ended", null_if_before("ended", "started"))
        .select(
            "file_path",
            "job_id",
            "started.submission_time",
            "ended.completion_time",
            elapsed("started.submission_time", "ended.completion_time").alias(
                "duration_ms"
            ),
            completion_status("ended.failed").alias("status"),
            fill_null("started.stages", 0).alias("stage_count"),
        )
    )
