"""Extract per-task timing and I/O metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.functions.numbers import elapsed
from afterglow.sources.event_fields import TASK_END, select_event_fields
from afterglow.sources.events import decode, is_event_type

KINDS = (TASK_END,)


def task_duration() -> Column:
    return elapsed("launch_time", "finish_time")


def task_status() -> Column:
    reason = F.col("end_reason")
    killed = F.col("killed") | (reason == "TaskKilled")
    failed = F.col("failed") | (reason != "Success")
    return F.when(killed, "KILLED").when(failed, "FAILED").otherwise("SUCCEEDED")


def shuffle_read_bytes() -> Column:
    return F.try_add("remote_read_bytes", "local_read_bytes")


def extract_task_timings(lines: DataFrame, *fields: str) -> DataFrame:
    """Parse every task end event into ``fields``, launch and finish times, and ``duration_ms``."""
    task_ends = decode(
        lines, select_event_fields(KINDS, "launch_time", "finish_time", *fields)
    )
    return task_ends.withColumn("duration_ms", task_duration())


def extract_task_ends(events: DataFrame) -> DataFrame:
    """Return one row per task end event. Among duplicates, the later has higher ``precedence``."""
    return events.filter(is_event_type(*KINDS) & F.isnotnull("task_id")).select(
        "file_path",
        F.col("line_no").alias("precedence"),
        "task_id",
        "stage_id",
        "executor_id",
        "host",
        "launch_time",
        "finish_time",
        task_duration().alias("duration_ms"),
        task_status().alias("status"),
        "input_bytes",
        "output_bytes",
        shuffle_read_bytes().alias("shuffle_read_bytes"),
        "shuffle_write_bytes",
        "gc_time",
    )
