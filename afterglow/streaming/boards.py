"""Streaming metrics for running applications and hosts."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.entities.applications import application_status
from afterglow.entities.jobs import job_failed
from afterglow.entities.tasks import extract_task_timings
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import MINUTE_MS, round_down
from afterglow.sources.event_fields import (
    APPLICATION_END,
    APPLICATION_START,
    JOB_END,
    JOB_START,
    select_event_fields,
)
from afterglow.sources.events import is_event_type, parse_lines
from afterglow.streaming.live_view import IncrementalView
from afterglow.streaming.running import AVAILABLE_NOW, TriggerOptions, StreamRun
from afterglow.streaming.sinks import ResultTable
from afterglow.tables import LOG_LINES, UNKNOWN


def _extract_progress_events(lines: DataFrame) -> DataFrame:
    fields = select_event_fields(
        [APPLICATION_START, JOB_START, JOB_END], "app_id", "job_id", "job_result"
    )
    events = parse_lines(lines, fields).filter("kind IS NOT NULL")
    job_line_no = F.when(F.isnotnull("job_id"), F.col("line_no"))
    return events.select(
        "file_path",
        "job_id",
        F.when(is_event_type(APPLICATION_START), F.struct("line_no", "app_id")).alias(
            "started"
        ),
        is_event_type(APPLICATION_END).alias("ended"),
        F.when(is_event_type(JOB_START), job_line_no).alias("job_started_at"),
        F.when(job_failed(), job_line_no).alias("job_failed_at"),
        F.col("line_no").alias("last_line_no"),
    )


def _merge_progress(facts: DataFrame) -> DataFrame:
    return facts.groupBy("file_path", "job_id").agg(
        F.max("started").alias("started"),
        F.bool_or("ended").alias("ended"),
        F.min("job_started_at").alias("job_started_at"),
        F.max("job_failed_at").alias("job_failed_at"),
        F.max("last_line_no").alias("last_line_no"),
    )


def _aggregate_app_status(facts: DataFrame) -> DataFrame:
    failed_job_count = F.count_if(F.col("job_failed_at") > F.col("job_started_at"))
    return facts.groupBy("file_path").agg(
        fill_null(F.max("started")["app_id"], UNKNOWN).alias("app_id"),
        application_status(failed_job_count > 0, F.bool_or("ended")).alias("status"),
        F.count("job_started_at").alias("jobs_started"),
        failed_job_count.alias("jobs_failed"),
        F.max("last_line_no").alias("last_line_no"),
    )


APP_STATUS_VIEW = IncrementalView(
    ("file_path",), _extract_progress_events, _merge_progress, _aggregate_app_status
)


def stream_app_status(
    spark: SparkSession,
    source: str | PathLike,
    *,
    state_dir: str | PathLike | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each log's application ID, status, and counts of started and failed jobs."""
    run = StreamRun(spark, state_dir, pace)
    return APP_STATUS_VIEW.maintain(run.read(source, LOG_LINES), run)


def stream_task_windows(
    spark: SparkSession,
    source: str | PathLike,
    *,
    state_dir: str | PathLike | None = None,
    pace: TriggerOptions = AVAILABLE_NOW,
    window_minutes: int = 10,
) -> DataFrame:
    """Maintain finished and failed task totals per host over tumbling windows of finish time."""
    run = StreamRun(spark, state_dir, pace)
    window_start = round_down("finish_time", window_minutes * MINUTE_MS)
    totals = (
        extract_task_timings(run.read(source, LOG_LINES), "host", "failed")
        .filter("finish_time IS NOT NULL")
        .groupBy(
            window_start.alias("window_start"), fill_null("host", UNKNOWN).alias("host")
        )
        .agg(
            F.count("*").alias("task_count"),
            F.count_if("failed").alias("failed_count"),
            F.sum("duration_ms").alias("task_ms"),
        )
    )
    results = ResultTable(f"{run.folder}/results", totals, ["window_start", "host"])
    run.complete(totals.writeStream.outputMode("update").foreachBatch(results.publish))
    return results.read(spark)
