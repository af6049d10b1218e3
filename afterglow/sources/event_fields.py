"""Supported Spark listener events and the JSON paths of their fields."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import fill_null
from afterglow.sources.json_fields import (
    Field,
    counter,
    digits,
    flag,
    integer,
    integer_or_digits,
    integer_or_list,
    integers,
    nonzero_integer,
    raw_json,
    text,
    text_or_nested_text,
)

# Maps event type -> column name -> field definition.
EventFields = Mapping[str, Mapping[str, Field]]

EVENT_TYPE_PREFIX = "SparkListener"
LOG_START = "SparkListenerLogStart"
APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
ENVIRONMENT_UPDATE = "SparkListenerEnvironmentUpdate"
SQL_START = "SparkListenerSQLExecutionStart"
SQL_END = "SparkListenerSQLExecutionEnd"

_STAGE_INFO_FIELDS = {
    "stage_id": integer("Stage Info/Stage ID"),
    "attempt_id": counter("Stage Info/Stage Attempt ID"),
    "stage_name": text("Stage Info/Stage Name"),
    "num_tasks": counter("Stage Info/Number of Tasks"),
    "parent_ids": integers("Stage Info/Parent IDs"),
    "submission_time": integer("Stage Info/Submission Time"),
}
_STAGE_METRICS = {
    "input_bytes": "Input Metrics/Bytes Read",
    "input_records": "Input Metrics/Records Read",
    "output_bytes": "Output Metrics/Bytes Written",
    "output_records": "Output Metrics/Records Written",
    "shuffle_read_bytes": "Shuffle Read Metrics/Total Bytes Read",
    "shuffle_read_records": "Shuffle Read Metrics/Total Records Read",
    "shuffle_write_bytes": "Shuffle Write Metrics/Shuffle Bytes Written",
    "shuffle_write_records": "Shuffle Write Metrics/Shuffle Records Written",
}
STAGE_COUNTERS = tuple(_STAGE_METRICS)
_SQL_EXECUTION_FIELDS = {
    "execution_id": integer_or_digits("executionId", "Execution ID", "execution_id"),
    "sql_text": text("sqlText", "SQL Text", "sql"),
    "description": text("description"),
    "event_time": nonzero_integer("timestamp", "time", "Timestamp"),
}

EVENT_FIELDS: EventFields = {
    APPLICATION_START: {
        "app_id": text("App ID"),
        "app_name": text("App Name"),
        "app_user": text("User"),
        "spark_version": text("Spark Version"),
        "event_time": integer("Timestamp"),
    },
    APPLICATION_END: {"event_time": integer("Timestamp")},
    JOB_START: {
        "job_id": integer("Job ID"),
        "submission_time": integer("Submission Time"),
        "stage_ids": integers("Stage IDs"),
        "execution_id": digits("Properties/spark.sql.execution.id"),
    },
    JOB_END: {
        "job_id": integer("Job ID"),
        "completion_time": integer("Completion Time"),
        "job_result": text_or_nested_text("Job Result", members=("Result", "result")),
    },
    STAGE_SUBMITTED: _STAGE_INFO_FIELDS,
    STAGE_COMPLETED: {
        **_STAGE_INFO_FIELDS,
        "completion_time": integer("Stage Info/Completion Time"),
        "failure_reason": text("Stage Info/Failure Reason"),
        "num_failed_tasks": counter("Stage Info/Number of Failed Tasks"),
        **{
            name: counter(f"Stage Info/Task Metrics/{path}")
            for name, path in _STAGE_METRICS.items()
        },
    },
    TASK_END: {
        "stage_id": integer("Stage ID"),
        "attempt_id": counter("Stage Attempt ID"),
        "end_reason": text("Task End Reason/Reason"),
        "task_id": integer("Task Info/Task ID"),
        "executor_id": text("Task Info/Executor ID"),
        "host": text("Task Info/Host"),
        "launch_time": integer("Task Info/Launch Time"),
        "finish_time": integer("Task Info/Finish Time"),
        "failed": flag("Task Info/Failed"),
        "killed": flag("Task Info/Killed"),
        "gc_time": counter("Task Metrics/JVM GC Time"),
        "peak_memory": counter("Task Metrics/Peak Execution Memory"),
        "input_bytes": counter("Task Metrics/Input Metrics/Bytes Read"),
        "output_bytes": counter("Task Metrics/Output Metrics/Bytes Written"),
        "remote_read_bytes": counter(
            "Task Metrics/Shuffle Read Metrics/Remote Bytes Read"
        ),
        "local_read_bytes": counter(
            "Task Metrics/Shuffle Read Metrics/Local Bytes Read"
        ),
        "shuffle_write_bytes": counter(
            "Task Metrics/Shuffle Write Metrics/Shuffle Bytes Written"
        ),
    },
    EXECUTOR_ADDED: {
        "executor_id": text("Executor ID"),
        "event_time": integer("Timestamp"),
        "host": text("Executor Info/Host"),
        "total_cores": counter("Executor Info/Total Cores"),
        "max_memory": counter("Executor Info/Maximum Memory"),
    },
    EXECUTOR_REMOVED: {
        "executor_id": text("Executor ID"),
        "event_time": integer("Timestamp"),
    },
    ENVIRONMENT_UPDATE: {
        "environment": raw_json("Environment Update"),
        "spark_properties": raw_json("Spark Properties"),
        "system_properties": raw_json("System Properties"),
    },
    SQL_START: {
        **_SQL_EXECUTION_FIELDS,
        "plan": text(
            "physicalPlanDescription", "Physical Plan Description", "physicalPlan"
        ),
    },
    SQL_END: {
        **_SQL_EXECUTION_FIELDS,
        "error": text_or_nested_text(
            "error", "Error", "exception", "Exception", members=("message", "Message")
        ),
        "job_ids": integer_or_list("jobIds", "Job IDs", "job_ids"),
    },
}

# Accumulators (prefixed with "internal.metrics.") in which stock Spark logs stage totals.
_STAGE_ACCUMULATORS = {
    "input_bytes": ["input.bytesRead"],
    "input_records": ["input.recordsRead"],
    "output_bytes": ["output.bytesWritten"],
    "output_records": ["output.recordsWritten"],
    "shuffle_read_bytes": [
        "shuffle.read.remoteBytesRead",
        "shuffle.read.localBytesRead",
    ],
    "shuffle_read_records": ["shuffle.read.recordsRead"],
    "shuffle_write_bytes": ["shuffle.write.bytesWritten"],
    "shuffle_write_records": ["shuffle.write.recordsWritten"],
}


def _sum_accumulators(metrics: list[str]) -> Field:
    """Build a field that sums the last logged value of each accumulator in ``metrics``."""

    def get_last_value(accumulators: Column, metric: str) -> Column:
        matches = F.filter(
            accumulators, lambda acc: acc["name"] == f"internal.metrics.{metric}"
        )
        return fill_null(
            F.try_element_at(matches["value"], F.lit(-1)).try_cast("bigint"), 0
        )

    def sum_metrics(accumulators: Column) -> Column:
        return reduce(
            F.try_add, (get_last_value(accumulators, metric) for metric in metrics)
        )

    parsed_as = "array<struct<Name: string, Value: string>>"
    return Field.at(["Stage Info/Accumulables"], parsed_as, convert=sum_metrics)


def _with_fallbacks(
    event_type: str, fallbacks: Mapping[str, Field]
) -> dict[str, Field]:
    fields = EVENT_FIELDS[event_type]
    return {
        **fields,
        **{
            name: fields[name].otherwise(fallback)
            for name, fallback in fallbacks.items()
        },
    }


# EVENT_FIELDS with fallbacks to the JSON paths used by stock (unpatched) Spark.
STOCK_EVENT_FIELDS: EventFields = {
    **EVENT_FIELDS,
    LOG_START: {"spark_version": text("Spark Version")},
    STAGE_COMPLETED: _with_fallbacks(
        STAGE_COMPLETED,
        {
            name: _sum_accumulators(metrics)
            for name, metrics in _STAGE_ACCUMULATORS.items()
        },
    ),
    SQL_END: _with_fallbacks(SQL_END, {"error": text("errorMessage")}),
}


def select_event_fields(event_types: Iterable[str], *field_names: str) -> EventFields:
    """Return the field definitions for ``event_types``, limited to ``field_names`` if given."""
    fields_by_type = {
        event_type: EVENT_FIELDS[event_type] for event_type in event_types
    }
    if unknown_fields := set(field_names).difference(*fields_by_type.values()):
        raise ValueError(f"these kinds of event have no field {sorted(unknown_fields)}")
    return {
        event_type: {
            name: fields[name] for name in field_names or fields if name in fields
        }
        for event_type, fields in fields_by_type.items()
    }
