"""Test reports on small datasets with manually calculated expected results."""

from datetime import datetime, timedelta

from afterglow.reports.configs import exposed_secrets
from afterglow.reports.efficiency import (
    app_idle_time,
    executor_utilization,
    wasted_task_time,
)
from afterglow.reports.health import load_delays, orphan_rows
from afterglow.reports.lineage import table_lineage_depth, table_usage
from afterglow.reports.recurring import chronic_skew
from afterglow.reports.sql_executions import sql_stage_costs
from afterglow.tables import (
    APPLICATIONS,
    CONFIGS,
    ENTITY_TABLES,
    JOBS,
    SQL_EXECUTIONS,
    STAGES,
)
from tests.support.events import (
    app_end,
    collected,
    event,
    executor_added,
    executor_removed,
    task_end,
)
from tests.support.tables import DAY, NOON, values, write_tables


def task_end_on_executor(executor_id: str, start: int, end: int) -> str:
    info = {"Executor ID": executor_id, "Launch Time": start, "Finish Time": end}
    return event("TaskEnd", {"Task Info": info})


def succeeded(*statements: str) -> dict:
    return {
        SQL_EXECUTIONS: [
            {"sql_text": text, "status": "SUCCEEDED"} for text in statements
        ]
    }


def test_utilization_sums_executor_lifetimes_and_separates_excess_task_time(
    spark, tmp_path
):
    base_events = [
        executor_added("1", 0, 1),
        task_end_on_executor("1", 0, 1000),
        executor_removed("1", 1000),
    ]
    logs = {
        "added again": [
            *base_events,
            executor_added("1", 2000, cores=1),
            app_end(2100),
        ],
        "overbooked": [
            *base_events,
            task_end_on_executor("1", 900, 1300),
            task_end_on_executor("never added", 0, 50),
        ],
        "running": [
            executor_added("1", 0, 2),
            executor_added("2", 50, 2),
            task_end_on_executor("1", 25, 100),
        ],
    }
    assert values(
        executor_utilization(spark, write_tables(tmp_path, collected(logs)))
    ) == [
        ("added again", 1, 0, 1100, 1000, 0, 1000 / 1100),
        ("overbooked", 1, 0, 1000, 1000, 450, 1.0),
        ("running", 2, 1, 300, 75, 0, 0.25),
    ]


def test_table_is_never_read_only_if_no_statement_uses_it_as_input(spark, tmp_path):
    statements = succeeded(
        "INSERT INTO d.comma SELECT * FROM d.root",
        "/* nightly */ -- from d.purged\nINSERT OVERWRITE TABLE `d`.`quoted` VALUES (1.5)",
        "CREATE TABLE IF NOT EXISTS D.Made AS SELECT r.id FROM d.root r, d.comma c",
        "WITH q AS (SELECT * FROM `d`.`quoted`) INSERT INTO d.made SELECT * FROM q JOIN d.made",
        "DELETE FROM d.purged WHERE note = 'copied from d.made'",
        "MERGE INTO spark_catalog.d.purged p USING d.root ON p.id = 1 WHEN MATCHED THEN DELETE",
        "ANALYZE TABLE d.made COMPUTE STATISTICS",
    )
    usage = table_usage(spark, write_tables(tmp_path, statements))
    assert values(usage, "table_name", "writes", "reads", "never_read") == [
        ("d.comma", 1, 1, False),
        ("d.made", 2, 0, True),
        ("d.purged", 2, 0, True),
        ("d.quoted", 1, 1, False),
        ("d.root", 0, 3, False),
    ]


def test_lineage_depth_handles_deep_dag_with_two_sources_per_table(spark, tmp_path):
    statements = succeeded(
        *(
            f"insert into d.{prefix}{n + 1} select * from d.a{n} join d.b{n}"
            for n in range(34)
            for prefix in "ab"
        )
    )
    expected = [(f"d.{prefix}{n}", n, "d.a0") for n in range(1, 35) for prefix in "ab"]
    expected += [("d.a0", 0, "d.a0"), ("d.b0", 0, "d.b0")]
    assert values(
        table_lineage_depth(spark, write_tables(tmp_path, statements))
    ) == sorted(expected)


def test_idle_time_excludes_union_of_job_intervals(spark, tmp_path):
    spans = [(50, 200), (150, 300), (300, 350), (900, None)]
    jobs = [
        {"job_id": start, "submission_time": start, "completion_time": end}
        for start, end in spans
    ]
    tables = {APPLICATIONS: [{"start_time": 100, "end_time": 1100}], JOBS: jobs}
    idle_df = app_idle_time(spark, write_tables(tmp_path, tables))
    actual = values(idle_df, "peak_jobs", "lifetime_ms", "idle_ms", "idle_share")
    assert actual == [(2, 1000, 550, 0.55)]


def test_wasted_task_time_is_grouped_by_reason(spark, tmp_path):
    failed = task_end(0, 30, reason="FetchFailed")
    killed = task_end(0, 7, reason="TaskKilled")
    logs = {"a": [task_end(0, 99), failed, failed], "b": [failed, killed]}
    source = write_tables(tmp_path, collected(logs))
    assert values(wasted_task_time(spark, source)) == [
        (DAY, "main", "FAILED", "FetchFailed", 2, 3, 90),
        (DAY, "main", "KILLED", "TaskKilled", 1, 1, 7),
    ]


def test_chronic_skew_requires_at_least_two_skewed_runs(spark, tmp_path):
    skews = [("a", "join", 6), ("b", "join", 9), ("c", "join", 2)]
    skews += [("a", "scan", 50), ("b", "scan", 5)]
    stages = [
        {"app_id": app, "stage_id": n, "stage_name": name, "skew_factor": skew}
        | {"task_duration_p50": 10, "task_duration_max": 10 * skew}
        for n, (app, name, skew) in enumerate(skews)
    ]
    apps = [{"app_id": app, "app_name": "nightly"} for app in "abc"]
    result = chronic_skew(
        spark, write_tables(tmp_path, {APPLICATIONS: apps, STAGES: stages})
    )
    assert values(result) == [("main", "nightly", "join", 3, 2, 9.0, 130)]


def test_exposed_secrets_are_counted_but_not_shown(spark, tmp_path):
    # These are dummy passwords.
    config_values = ["hunter2", "hunter2", "swordfish", "***redacted***", "", None]
    rows = [
        {"config_key": "db.Password", "config_value": value} for value in config_values
    ]
    rows.append({"config_key": "db.url", "config_value": "x"})
    source = write_tables(tmp_path, {CONFIGS: rows})
    assert values(exposed_secrets(spark, source)) == [
        ("main", "db.Password", 3, 2, DAY, DAY)
    ]


def test_rows_without_same_day_application_are_orphans(spark, tmp_path):
    tables = dict.fromkeys(ENTITY_TABLES, [{}])
    tables[APPLICATIONS] = [{}, {"app_id": "lost", "dt": "2026-03-07"}]
    tables[JOBS] = [{}, {"app_id": "lost"}, {"app_id": "lost"}, {"app_id": "gone"}]
    orphans = orphan_rows(spark, write_tables(tmp_path, tables))
    assert values(orphans) == [(DAY, "main", JOBS.name, 2, 3)]


def test_reload_does_not_mark_application_as_late(spark, tmp_path):
    on_time = datetime(2026, 3, 9, 23, 59)
    late = datetime(2026, 3, 10)
    apps = [
        {"create_time": on_time},
        {"create_time": late},
        {"app_id": "b", "create_time": late},
    ]
    delays = load_delays(spark, write_tables(tmp_path, {APPLICATIONS: apps}))
    assert values(delays) == [(DAY, "main", 2, 1, 1, on_time, late)]


def test_sql_stage_costs_use_latest_stage_records_of_listed_jobs(spark, tmp_path):
    raw_job_ids = ["[1, 2, 2, -1]", "[2]", "[1, 2"]
    stages = [(1, 7, 10, 3.0), (2, 5, None, 3.0), (2, 6, 1, 0.0), (-1, 8, 500, 9.0)]
    columns = ("job_id", "stage_id", "input_bytes", "skew_factor")
    rows = [dict(zip(columns, stage, strict=True)) for stage in stages]
    tables = {
        SQL_EXECUTIONS: [
            {"execution_id": n, "job_ids": ids} for n, ids in enumerate(raw_job_ids)
        ],
        STAGES: [*rows, rows[0] | {"job_id": 2, "create_time": NOON - timedelta(1)}],
    }
    costs = sql_stage_costs(spark, write_tables(tmp_path, tables))
    actual = values(
        costs, "execution_id", "stage_count", "input_bytes", "max_skew_stage_id"
    )
    assert actual == [(0, 3, 11, 5), (1, 2, 1, 5), (2, 0, 0, None)]
