"""Builders for event log lines in Spark's listener event JSON format."""

import json
from collections.abc import Iterable, Mapping

from afterglow.tables import LOG_FILES, LOG_LINES, Table


def event(event_type: str, fields: Mapping | None = None) -> str:
    package = (
        "org.apache.spark.sql.execution.ui." if event_type.startswith("SQL") else ""
    )
    return json.dumps(
        {"Event": f"{package}SparkListener{event_type}", **(fields or {})}
    )


def app_start(app_id, at=1000, name="nightly", user="ada") -> str:
    fields = {"App ID": app_id, "App Name": name, "User": user, "Timestamp": at}
    return event("ApplicationStart", fields)


def app_end(at=9000) -> str:
    return event("ApplicationEnd", {"Timestamp": at})


def job_start(job_id, at=None, stages=(), execution=None) -> str:
    fields = {"Job ID": job_id, "Submission Time": at, "Stage IDs": stages}
    return event(
        "JobStart", {**fields, "Properties": {"spark.sql.execution.id": execution}}
    )


def job_end(job_id, at=None, result="JobSucceeded") -> str:
    fields = {"Job ID": job_id, "Completion Time": at, "Job Result": {"Result": result}}
    return event("JobEnd", fields)


def stage_submitted(stage_id, attempt=0, name=None, at=None) -> str:
    info = {"Stage ID": stage_id, "Stage Attempt ID": attempt, "Stage Name": name}
    return event("StageSubmitted", {"Stage Info": {**info, "Submission Time": at}})


def stage_completed(stage_id, attempt=0, name=None, at=None, failure=None) -> str:
    info = {"Stage ID": stage_id, "Stage Attempt ID": attempt, "Stage Name": name}
    info |= {"Completion Time": at, "Failure Reason": failure}
    return event("StageCompleted", {"Stage Info": info})


def task_end(
    stage_id, duration_ms, attempt=0, task_id=None, read=0, memory=0, reason="Success"
) -> str:
    fields = {
        "Stage ID": stage_id,
        "Stage Attempt ID": attempt,
        "Task End Reason": {"Reason": reason},
        "Task Info": {
            "Task ID": task_id,
            "Launch Time": 5000,
            "Finish Time": 5000 + duration_ms,
        },
        "Task Metrics": {
            "Input Metrics": {"Bytes Read": read},
            "Peak Execution Memory": memory,
        },
    }
    return event("TaskEnd", fields)


def executor_added(executor_id, at=None, cores=None, memory=None) -> str:
    info = {"Host": "worker", "Total Cores": cores, "Maximum Memory": memory}
    fields = {"Executor ID": executor_id, "Timestamp": at, "Executor Info": info}
    return event("ExecutorAdded", fields)


def executor_removed(executor_id, at) -> str:
    return event("ExecutorRemoved", {"Executor ID": executor_id, "Timestamp": at})


def environment(spark_properties, system_properties=None) -> str:
    fields = {
        "Spark Properties": spark_properties,
        "System Properties": system_properties,
    }
    return event("EnvironmentUpdate", fields)


def sql_start(execution_id, description, at=None) -> str:
    fields = {"executionId": execution_id, "description": description, "time": at}
    return event("SQLExecutionStart", fields)


def sql_end(execution_id, /, at=None, **extra_fields) -> str:
    return event(
        "SQLExecutionEnd", {"executionId": execution_id, "time": at, **extra_fields}
    )


def build_minimal_application_log(app_id: str) -> list[str]:
    """Build an event log that produces one row in each entity table."""
    return [
        app_start(app_id),
        environment({"spark.executor.memory": "4g"}),
        executor_added("1", at=1100, cores=2),
        sql_start(0, "SELECT 1", at=1200),
        job_start(0, at=1300, stages=[0], execution="0"),
        stage_submitted(0, at=1300),
        task_end(0, 50, task_id=0),
        stage_completed(0, at=1400),
        job_end(0, at=1400),
        sql_end(0, at=1500),
        app_end(),
    ]


def to_log_line_rows(logs: Mapping[str, Iterable[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line": line}
        for path, lines in logs.items()
        for line_no, line in enumerate(lines, 1)
    ]


def collected(
    logs: Mapping[str, Iterable[str]], **file_metadata
) -> dict[Table, list[dict]]:
    """Build the collector's file and line tables for ``logs``, with the lines in reverse order."""
    files = [{"file_path": path, **file_metadata} for path in logs]
    return {LOG_FILES: files, LOG_LINES: to_log_line_rows(logs)[::-1]}


def to_file_bytes(lines: Iterable[str]) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()
