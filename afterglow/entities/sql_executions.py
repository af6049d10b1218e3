"""Extract SQL executions with their statement, status and associated jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.entities.jobs import completion_status
from afterglow.entities.order import first_event, last_event, null_if_before
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import elapsed
from afterglow.functions.sql_text import format_id_list, statement
from afterglow.sources.event_fields import JOB_START, SQL_END, SQL_START
from afterglow.sources.events import is_event_type

KINDS = (SQL_START, SQL_END, JOB_START)
EXECUTION_KEY = ("file_path", "execution_id")
MAX_ERROR_LENGTH = 1000


def extract_sql_executions(events: DataFrame) -> DataFrame:
    """Return one row per log and execution with a SQL statement, which excludes DataFrame actions.

    An execution begins at its last start event with a statement or, if that is missing, at its
    first end event with one. End events, errors and jobs logged before that point belong to an
    earlier use of the same execution ID and are ignored.
    """
    job_links = F.filter(
        "links", lambda link: link["line_no"] >= F.col("opened.line_no")
    )
    executions = _aggregate_start_end_events(events).join(
        _collect_execution_jobs(events), list(EXECUTION_KEY), "left"
    )
    return executions.select(
        *EXECUTION_KEY,
        F.col("opened.statement").alias("sql_text"),
        "opened.description",
        F.col("opened.plan").alias("physical_plan_description"),
        fill_null("opened.start_time", 0).alias("start_time"),
        F.col("ended.event_time").alias("end_time"),
        elapsed("opened.start_time", "ended.event_time").alias("duration_ms"),
        format_id_list(F.sort_array(job_links["job_id"])).alias("job_ids"),
        completion_status("ended.failed").alias("status"),
        null_if_before("last_error", "opened")["text"].alias("error_message"),
    )


def _aggregate_start_end_events(events: DataFrame) -> DataFrame:
    is_start = is_event_type(SQL_START)
    is_end = is_event_type(SQL_END)
    has_statement = F.isnotnull("statement")
    has_error = F.isnotnull("error")
    start_fields = ("statement", "description", "plan", "start_time")
    start_event = F.coalesce(
        last_event(is_start & has_statement, *start_fields),
        first_event(is_end & has_statement, *start_fields),
    )
    error_text = F.substring("error", 1, MAX_ERROR_LENGTH)
    return (
        events.filter((is_start | is_end) & F.isnotnull("execution_id"))
        .withColumn("statement", statement("sql_text", "description"))
        .withColumn("start_time", F.when(is_start, F.col("event_time")))
        .groupBy(*EXECUTION_KEY)
        .agg(
            start_event.alias("opened"),
            last_event(is_end, "event_time", failed=has_error).alias("ended"),
            last_event(has_error, text=error_text).alias("last_error"),
        )
        .filter("opened IS NOT NULL")
        .withColumn("ended", null_if_before("ended", "opened"))
    )


def _collect_execution_jobs(events: DataFrame) -> DataFrame:
    """Collect each execution's distinct job IDs, with the last line number linking each to it.

    Job start events carry the execution ID, and SQL end events may list job IDs. Links are
    deduplicated first, so the collected array is about the size of the final ``job_ids`` column.
    """
    return (
        events.filter(is_event_type(JOB_START, SQL_END) & F.isnotnull("execution_id"))
        .withColumn("job_id", F.explode(F.coalesce("job_ids", F.array("job_id"))))
        .filter("job_id IS NOT NULL")
        .groupBy(*EXECUTION_KEY, "job_id")
        .agg(F.max("line_no").alias("line_no"))
        .groupBy(*EXECUTION_KEY)
        .agg(F.collect_list(F.struct("job_id", "line_no")).alias("links"))
    )
