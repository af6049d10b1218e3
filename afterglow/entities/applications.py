"""Extract application metadata, status and executor resource totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.entities.jobs import job_failed
from afterglow.entities.order import first_line_no, last_event, last_line_no
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import MEGABYTE, elapsed, floor_div, safe_int_count
from afterglow.sources.event_fields import (
    APPLICATION_END,
    APPLICATION_START,
    EXECUTOR_ADDED,
    JOB_END,
    JOB_START,
    LOG_START,
)
from afterglow.sources.events import is_event_type
from afterglow.tables import UNKNOWN

EVENT_TYPES = (
    LOG_START,
    APPLICATION_START,
    APPLICATION_END,
    JOB_START,
    JOB_END,
    EXECUTOR_ADDED,
)


def identify(files: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``app_id`` to ``files``: 'unknown' if the log has none, null if it is unreadable."""
    app_ids = (
        events.filter(is_event_type(APPLICATION_START))
        .groupBy("file_path")
        .agg(F.max_by("app_id", "line_no").alias("app_id"))
    )
    app_id = F.when(F.isnull("io_error"), fill_null("app_id", UNKNOWN))
    return files.join(app_ids, "file_path", "left").withColumn("app_id", app_id)


def application_status(has_failed_job: Column, has_ended: Column) -> Column:
    """Derive the application status. Any failed job makes it FAILED, regardless of how it ends."""
    return (
        F.when(has_failed_job, "FAILED")
        .when(has_ended, "FINISHED")
        .otherwise("RUNNING")
    )


def extract_applications(events: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per ``file_path`` in ``logs``, including logs with no events."""
    totals = (
        _aggregate_lifecycle_events(events)
        .groupBy("file_path")
        .agg(
            F.max("started").alias("started"),
            F.max("ended").alias("ended"),
            F.max("log_version").alias("log_version"),
            F.bool_or(F.col("job_failed") & F.isnotnull("job_id")).alias("job_failed"),
            F.count("executor").alias("executors"),
            F.try_sum("executor.total_cores").alias("cores"),
            F.try_sum(floor_div("executor.max_memory", MEGABYTE)).alias("memory_mb"),
        )
    )
    logs_with_totals = logs.select("file_path").join(totals, "file_path", "left")
    return logs_with_totals.select(
        "file_path",
        fill_null("started.app_name", UNKNOWN).alias("app_name"),
        fill_null("started.event_time", 0).alias("start_time"),
        F.col("ended.event_time").alias("end_time"),
        elapsed("started.event_time", "ended.event_time").alias("duration_ms"),
        application_status(F.col("job_failed"), F.isnotnull("ended")).alias("status"),
        fill_null("started.app_user", UNKNOWN).alias("app_user"),
        F.coalesce("started.spark_version", "log_version", F.lit(UNKNOWN)).alias(
            "spark_version"
        ),
        safe_int_count("executors").alias("executor_count"),
        safe_int_count("cores").alias("total_cores"),
        fill_null("memory_mb", 0).alias("total_memory_mb"),
    )


def _aggregate_lifecycle_events(events: DataFrame) -> DataFrame:
    """Aggregate each log into one row per job, one per executor and one for the application.

    No event has both a job ID and an executor ID, so a single aggregation produces all three.
    """
    app_start_fields = ("event_time", "app_name", "app_user", "spark_version")
    executor_added = is_event_type(EXECUTOR_ADDED) & F.isnotnull("executor_id")
    return (
        events.filter(is_event_type(*EVENT_TYPES))
        .groupBy("file_path", "job_id", "executor_id")
        .agg(
            last_event(is_event_type(APPLICATION_START), *app_start_fields).alias(
                "started"
            ),
            last_event(is_event_type(APPLICATION_END), "event_time").alias("ended"),
            last_event(is_event_type(LOG_START), "spark_version")[
                "spark_version"
            ].alias("log_version"),
            last_event(executor_added, "total_cores", "max_memory").alias("executor"),
            (
                last_line_no(job_failed()) > first_line_no(is_event_type(JOB_START))
            ).alias("job_failed"),
        )
    )
