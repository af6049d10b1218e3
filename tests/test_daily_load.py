"""Operational tests for the daily load: reruns, partial failures, reloads and unreadable files."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from afterglow import storage
from afterglow.entities.applications import identify
from afterglow.functions.dates import yesterday
from afterglow.plans.daily_load import (
    LoadFailed,
    LoadOptions,
    load,
    load_day,
    reload_day,
)
from afterglow.plans.quarantine import FailureLimits
from afterglow.session import run_concurrently
from afterglow.sources.logs import LogTables
from afterglow.streaming.ingest import stream_log_load
from afterglow.tables import (
    APPLICATIONS,
    DIAGNOSIS,
    ENTITY_TABLES,
    JOBS,
    LEDGER,
    QUARANTINED_FILES,
    QUARANTINED_LINES,
    STAGES,
    TASKS,
)
from afterglow.warehouse.catalog import Warehouse
from tests.support.events import (
    app_start,
    collected,
    environment,
    job_start,
    build_minimal_application_log,
)
from tests.support.tables import DAY, create_dataframe, values, write_tables


@pytest.fixture
def logs(spark, tmp_path):
    return LogTables(spark, tmp_path / "collected")


@pytest.fixture
def arrive(logs):
    def write_logs(*app_ids, **file_metadata):
        files = {
            f"/logs/{app_id}": build_minimal_application_log(app_id)
            for app_id in app_ids
        }
        write_tables(logs.source, collected(files, **file_metadata))

    return write_logs


def test_incremental_load_adds_only_new_logs(logs, arrive, warehouse):
    arrive("a", "running.inprogress")
    arrive("b", cluster_name="other")
    load_day(logs, warehouse, "main", DAY)
    arrive("c")
    assert values(load_day(logs, warehouse, None, DAY).entries, "app_id") == ["b", "c"]
    assert values(load_day(logs, warehouse, None, DAY).statistics()) == []
    load_day(logs, warehouse, "other", DAY, LoadOptions(resume=False))

    for table in ENTITY_TABLES:
        assert values(warehouse.read(table), "app_id") == ["a", "b", "c"]
    assert values(warehouse.read(STAGES), "task_duration_max") == [0, 0, 0]
    assert warehouse.read(LEDGER).count() == 4
    assert not warehouse.has(TASKS)


def test_interrupted_load_writes_no_ledger_entries(
    logs, arrive, warehouse, monkeypatch
):
    arrive("a", modification_time=datetime.fromisoformat(yesterday()))
    original_upsert = Warehouse.upsert

    def fail_on_jobs(self, table, df):
        if table == JOBS:
            raise OSError("storage is full")
        return original_upsert(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "upsert", fail_on_jobs)
        load_day(logs, warehouse)
    assert not warehouse.has(LEDGER)

    load_day(logs, warehouse)
    assert [
        warehouse.read(table).count() for table in (APPLICATIONS, JOBS, LEDGER)
    ] == [1, 1, 1]


def test_exceeding_failure_threshold_fails_load_after_writing(logs, arrive, warehouse):
    arrive(*"abcdefghi")
    arrive("tenth", io_error="lost")
    arrive("j", cluster_name="other")
    arrive("half", cluster_name="other", io_error="x" * 600)
    result = load(logs, warehouse, options=LoadOptions(on_file_error="quarantine"))

    cluster_stats = values(
        result.statistics(), "cluster_name", "success_pct", "run_failed"
    )
    assert cluster_stats == [("main", 90.0, False), ("other", 50.0, True)]
    with pytest.raises(LoadFailed, match="1 of 2 logs of other"):
        result.raise_if_failed()
    assert values(warehouse.read(APPLICATIONS), "app_id") == list("abcdefghij")
    quarantined = values(warehouse.read(QUARANTINED_FILES), "error_msg", "saved_lines")
    assert quarantined == [("lost", 11), ("x" * 500, 11)]

    assert values(load_day(logs, warehouse, "main", DAY).entries, "status") == [
        "FAILED"
    ]
    with pytest.raises(LoadFailed, match="1 of 1"):
        load_day(logs, warehouse, "other", DAY, LoadOptions(on_file_error="quarantine"))
    assert warehouse.read(QUARANTINED_LINES).count() == 22


def test_fail_fast_load_aborts_before_writing(logs, arrive, warehouse):
    arrive("a")
    arrive("b", io_error="lost")
    with pytest.raises(LoadFailed, match="/logs/b"):
        load(logs, warehouse, options=LoadOptions(on_file_error="fail"))
    assert not warehouse.has(APPLICATIONS)


def test_reload_overwrites_only_the_target_date(spark, logs, arrive, warehouse):
    existing_rows = [{"app_id": "wrong"}, {"app_id": "earlier", "dt": "2026-03-07"}]
    for table in (APPLICATIONS, DIAGNOSIS):
        warehouse.append(table, create_dataframe(spark, table, existing_rows))
    warehouse.append(
        LEDGER,
        create_dataframe(
            spark, LEDGER, [{"file_path": "/logs/a", "status": "SUCCESS"}]
        ),
    )
    arrive("a")
    with pytest.raises(LoadFailed, match="no logs"):
        reload_day(logs, warehouse, "2026-03-07")
    for _ in range(2):
        reload_day(logs, warehouse, DAY)
        assert values(warehouse.read(APPLICATIONS), "app_id") == ["a", "earlier"]
        assert values(warehouse.read(DIAGNOSIS), "app_id") == ["earlier"]
        assert values(warehouse.read(LEDGER), "file_path") == ["/logs/a"]


def test_concurrent_cluster_loads_do_not_overwrite_each_other(
    spark, logs, arrive, warehouse
):
    for cluster in "ab":
        arrive(cluster, cluster_name=cluster)

    def load_cluster(cluster):
        cluster_warehouse = Warehouse(
            spark, f"{warehouse.database}_{cluster}", warehouse.location
        )
        load_day(logs, cluster_warehouse, cluster, DAY)

    run_concurrently(spark, "ab", load_cluster)
    for table in (*ENTITY_TABLES, LEDGER):
        assert values(warehouse.read(table), "cluster_name") == ["a", "b"]


def test_upsert_writes_nothing_on_lock_timeout(spark, warehouse):
    no_wait_warehouse = Warehouse(
        spark, warehouse.database, warehouse.location, lock_wait_seconds=0
    )
    table_lock = storage.lock(spark, f"{warehouse.location}/_locks/{JOBS.name}", 0)
    with table_lock, pytest.raises(storage.LockTimeout):
        no_wait_warehouse.upsert(JOBS, create_dataframe(spark, JOBS, [{"job_id": 1}]))
    assert not warehouse.has(JOBS)


def test_streaming_out_of_order_attempts_matches_batch_load(
    spark, logs, tmp_path, warehouse
):
    def build_attempt_log(attempt, *job_ids):
        job_starts = (job_start(job_id, at=attempt) for job_id in job_ids)
        return {
            f"/logs/a_{attempt}": [
                *build_minimal_application_log("a"),
                app_start("a", at=attempt),
                *job_starts,
            ]
        }

    def run_stream(new_logs):
        write_tables(logs.source, collected(new_logs))
        stream_log_load(
            spark, logs.source, state_dir=tmp_path / "state", warehouse=warehouse
        )
        return set(tmp_path.glob("warehouse/*/*/*.parquet"))

    run_stream(build_attempt_log(1, 1, 2) | build_attempt_log(3, 3))
    existing_files = run_stream(build_attempt_log(2, 2, 3))
    assert existing_files < run_stream({"/logs/b": build_minimal_application_log("b")})
    batch_warehouse = load(logs, Warehouse.temporary(spark)).warehouse
    for table in ENTITY_TABLES:
        streamed_rows = values(warehouse.read(table).drop("create_time"))
        batch_rows = values(batch_warehouse.read(table).drop("create_time"))
        assert streamed_rows == batch_rows
    jobs_df = warehouse.read(JOBS).filter("job_id > 0")
    assert values(jobs_df, "job_id", "submission_time") == [(1, 1), (2, 2), (3, 3)]


def test_checkpoints_contain_no_secrets_and_are_deleted_after_load(
    spark, logs, warehouse, monkeypatch
):
    def find_new_checkpoint_files():
        return (
            set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))
            - existing_files
        )

    def spy_identify(files_df, events_df):
        checkpoint_contents.extend(
            str(pq.ParquetFile(file).read().to_pylist())
            for file in find_new_checkpoint_files()
        )
        return identify(files_df, events_df)

    # The password is fake.
    env_event = environment(
        {"spark.db.password": "hunter2", "spark.a": "plain"}, {"pin": "hunter2"}
    )
    write_tables(logs.source, collected({"log": [env_event]}))
    checkpoint_contents, existing_files = [], set()
    existing_files = find_new_checkpoint_files()
    monkeypatch.setattr("afterglow.plans.daily_load.identify", spy_identify)
    load(logs, warehouse)
    assert "plain" in "".join(checkpoint_contents) and "hunter2" not in "".join(
        checkpoint_contents
    )
    assert not find_new_checkpoint_files()


def test_rejects_invalid_arguments(logs, warehouse):
    for invalid_call in (
        lambda: load_day(logs, warehouse, "main", "08.03.2026"),
        lambda: load_day(logs, warehouse, "", DAY),
        lambda: reload_day(logs, warehouse, None),
        lambda: LoadOptions(on_file_error="ignore"),
        lambda: FailureLimits(max_failure_rate=10),
    ):
        with pytest.raises(ValueError):
            invalid_call()
