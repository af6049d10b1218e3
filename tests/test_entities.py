"""Tests for entity extraction from event logs. Each log is named after the scenario it covers."""

import pytest

from afterglow.entities.applications import identify
from afterglow.entities.extraction import Extraction
from afterglow.entities.stages import TASK_STATISTICS
from afterglow.functions.redaction import REDACTED, ConfigPolicy
from afterglow.scratch import materialize
from afterglow.sources.events import decode
from afterglow.sources.listing import select_by_modification_day
from afterglow.tables import (
    APPLICATIONS,
    CONFIGS,
    EXECUTORS,
    JOBS,
    LOG_FILES,
    LOG_LINES,
    SQL_EXECUTIONS,
    STAGES,
    TASKS,
)
from tests.support.events import (
    app_end,
    app_start,
    collected,
    environment,
    executor_added,
    executor_removed,
    job_end,
    job_start,
    sql_end,
    sql_start,
    stage_completed,
    stage_submitted,
    task_end,
)
from tests.support.tables import create_dataframe, sort_rows

LOG_SCENARIOS = {
    "finished": [
        job_start(1, at=10, stages=[0, 1]),
        job_end(1, at=25),
        app_end(at=3000),
    ],
    "failed_job": [job_start(1), job_end(1, result="JobFailed"), app_end()],
    "failed_stage": [stage_completed(0, failure="lost"), app_end()],
    "restarted_job": [
        job_start(1, at=10),
        job_end(1, 20, "JobFailed"),
        job_start(1, at=30),
    ],
    "early_ends": [job_end(1, result="JobFailed"), job_end(2), job_start(1)],
    "executors": [
        executor_removed("1", at=5),
        executor_added("1", at=10, cores=8, memory=2**33),
        executor_removed("1", at=20),
        executor_added("1", at=30, cores=2, memory=2**21 - 1),
        executor_added("2", at=40, cores=4, memory=2**21 - 1),
        executor_removed("2", at=50),
        executor_removed("3", at=60),
    ],
    "skewed": [
        task_end(0, 0, memory=77),
        *(
            task_end(0, duration_ms, read=duration_ms // 10)
            for duration_ms in (1000, 2000, 3000)
        ),
        task_end(0, 10_000, read=600),
        stage_completed(0),
        task_end(0, 99_000, memory=99),
    ],
    "retried": [
        job_start(1, stages=[0, 1]),
        stage_submitted(0, name="first", at=10),
        task_end(0, 500),
        stage_completed(0, failure="lost"),
        stage_submitted(0, attempt=1, name="second", at=100),
        task_end(0, 900),
        stage_completed(0, attempt=1, at=130),
        stage_submitted(1),
        job_start(2, stages=[0]),
    ],
    "completed_twice": [
        stage_submitted(0, name="submitted"),
        task_end(0, 500),
        stage_completed(0),
        task_end(0, 40),
        stage_completed(0, name="recalled"),
        stage_submitted(0, name="too late"),
    ],
    "tasks": [
        task_end(0, 10, task_id=1),
        task_end(0, 20, task_id=1, reason="FetchFailed"),
        task_end(0, -5, task_id=2, reason="TaskKilled"),
        task_end(0, 30),
    ],
    "sql": [
        job_start(1, execution="0"),
        sql_start(0, "SELECT 0", at=10),
        job_start(10, execution="0"),
        sql_end(0, at=20, error="boom", jobIds=[2, 10]),
        sql_end(0, at=30),
        sql_start(1, "collect at App.scala:3"),
        sql_end(1, at=40),
        sql_end(2, at=50, description="DROP TABLE t", error="denied"),
        sql_start(3, "USE x"),
    ],
    # The tokens are dummy values.
    "budget": [
        environment(
            [["spark.a", "1"], "no pair", ["spark.token", "abc"], ["spark.a", "2"]]
        ),
        environment(
            {"x": "1", "spark.token": "abd", "spark.z": None, "spark.a": "too late"}
        ),
    ],
    "categories": [
        environment({"spark.a": "own"}, {"spark.a": "system", "spark.b": "system"})
    ],
}
OTHER_LOGS = {
    "empty": [],
    "attempt_1": [
        app_start("twice", name="first"),
        job_start(1, at=1),
        job_start(2, at=1),
    ],
    "attempt_2": [
        app_start("other"),
        app_start("twice", name="second"),
        job_start(1, at=2),
    ],
}


@pytest.fixture(scope="module")
def rows_of(spark):
    policy = ConfigPolicy(max_configs_per_app=4, collect_system_properties=True)
    extraction = Extraction(task_statistics=True, task_table=True, config_policy=policy)
    scenario_logs = {
        name: [app_start(name), *lines] for name, lines in LOG_SCENARIOS.items()
    }
    tables = collected(scenario_logs | OTHER_LOGS)
    lines_df = create_dataframe(spark, LOG_LINES, tables[LOG_LINES])
    events_df = materialize(
        decode(lines_df, extraction.fields(extraction.tables)), "events"
    )
    logs_df = identify(
        select_by_modification_day(
            create_dataframe(spark, LOG_FILES, tables[LOG_FILES])
        ),
        events_df,
    )
    rows_by_table = {
        table: extraction.rows(table, events_df, logs_df).collect()
        for table in extraction.tables
    }

    def get_app_rows(table, app_id, *columns):
        rows = (row for row in rows_by_table[table] if row.app_id == app_id)
        return sort_rows([row[name] for name in columns] for row in rows)

    return get_app_rows


@pytest.mark.parametrize(
    "story, status",
    [
        ("finished", "FINISHED"),
        ("failed_job", "FAILED"),
        ("failed_stage", "FINISHED"),
        ("restarted_job", "FAILED"),
        ("early_ends", "RUNNING"),
    ],
)
def test_application_status(rows_of, story, status):
    assert rows_of(APPLICATIONS, story, "status") == [(status,)]


def test_empty_log_produces_unknown_application(rows_of):
    columns = ("app_name", "start_time", "end_time", "duration_ms", "executor_count")
    assert rows_of(APPLICATIONS, "unknown", *columns) == [("unknown", 0, None, 0, 0)]


def test_deduplication_keeps_latest_attempt_per_key(rows_of):
    assert rows_of(APPLICATIONS, "twice", "app_name") == [("second",)]
    assert rows_of(JOBS, "twice", "job_id", "submission_time") == [(1, 2), (2, 1)]


def test_job_uses_last_start_and_subsequent_end_event(rows_of):
    columns = ("job_id", "submission_time", "duration_ms", "status", "stage_count")
    assert rows_of(JOBS, "finished", *columns) == [(1, 10, 15, "SUCCEEDED", 2)]
    assert rows_of(JOBS, "restarted_job", *columns) == [(1, 30, 0, "RUNNING", 0)]
    assert rows_of(JOBS, "early_ends", *columns) == [(1, None, 0, "RUNNING", 0)]


def test_re_adding_executor_clears_remove_time(rows_of):
    lifetimes = rows_of(
        EXECUTORS, "executors", "executor_id", "add_time", "remove_time"
    )
    assert lifetimes == [("1", 30, None), ("2", 40, 50)]
    totals = rows_of(
        APPLICATIONS, "executors", "executor_count", "total_cores", "total_memory_mb"
    )
    assert totals == [(2, 6, 2)]


def test_task_statistics_exclude_zero_duration_and_late_tasks(rows_of):
    assert rows_of(STAGES, "skewed", *TASK_STATISTICS) == [
        (3000, *[10_000] * 3, 3.33, 2.0, 77)
    ]


def test_stage_uses_last_completed_attempt(rows_of):
    columns = ("stage_name", "job_id", "status", "duration_ms", "task_duration_max")
    assert rows_of(STAGES, "retried", *columns) == [("second", 2, "SUCCEEDED", 30, 0)]
    assert rows_of(STAGES, "failed_stage", *columns) == [
        ("Stage 0", -1, "FAILED", 0, 0)
    ]
    assert rows_of(STAGES, "completed_twice", *columns) == [
        ("recalled", -1, "SUCCEEDED", 0, 40)
    ]


def test_task_uses_last_end_event(rows_of):
    actual = rows_of(TASKS, "tasks", "task_id", "duration_ms", "status")
    assert actual == [(1, 20, "FAILED"), (2, 0, "KILLED")]


def test_sql_executions(rows_of):
    columns = (
        "sql_text",
        "start_time",
        "duration_ms",
        "status",
        "error_message",
        "job_ids",
    )
    assert rows_of(SQL_EXECUTIONS, "sql", "execution_id", *columns) == [
        (0, "SELECT 0", 10, 20, "SUCCEEDED", "boom", "[2, 10]"),
        (2, "DROP TABLE t", 0, 0, "FAILED", "denied", "[]"),
        (3, "USE x", 0, 0, "RUNNING", None, "[]"),
    ]


def test_config_limit_is_applied_in_log_order(rows_of):
    actual = rows_of(CONFIGS, "budget", "config_key", "config_value")
    assert actual == [("spark.a", "2"), ("spark.token", REDACTED), ("spark.z", "None")]


def test_spark_category_takes_precedence_for_duplicate_config_key(rows_of):
    actual = rows_of(CONFIGS, "categories", "config_key", "config_category")
    assert actual == [("spark.a", "spark"), ("spark.b", "system")]


def test_task_events_are_not_parsed_by_default():
    assert not any(
        "Task" in event_type for event_type in Extraction().fields(Extraction().tables)
    )
