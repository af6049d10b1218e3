"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from afterglow.cli.registry import STREAMS
from afterglow.crosscheck import load_duckdb_sql
from afterglow.streaming.alerts import stream_skew_alerts
from afterglow.streaming.boards import stream_task_windows
from afterglow.streaming.ingest import stream_application_upsert
from afterglow.streaming.running import TriggerOptions
from afterglow.streaming.sinks import ChangeLog, ResultTable
from afterglow.tables import APPLICATIONS, LEDGER, LOG_FILES, LOG_LINES
from tests.support.awkward import generate_edge_case_tables
from tests.support.events import to_log_line_rows, stage_completed, task_end
from tests.support.tables import assert_same_rows, run_sql, values, write_tables


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_from_checkpoint(spark, tmp_path, warehouse, name):
    job = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    source = tmp_path / "source"
    options = {
        "state_dir": tmp_path / "state",
        "pace": TriggerOptions(files_per_batch=1),
    }
    if "warehouse" in job.__kwdefaults__:
        options["warehouse"] = warehouse
    source_tables = (LOG_FILES, LOG_LINES, APPLICATIONS, LEDGER)
    for chunk_ids in ([0], [1, 2], []):
        for chunk_id in chunk_ids:
            write_tables(
                source, {table: tables[table][chunk_id::3] for table in source_tables}
            )
        result = job(spark, source, **options).collect()
        assert_same_rows(result, run_sql(source, load_duckdb_sql(job))[1])
    assert result


def test_late_events_trigger_update_and_retract_alert(spark, tmp_path):
    durations = [100, 10, 10, 900]
    log = [task_end(0, 10), stage_completed(0), *(task_end(0, ms) for ms in durations)]
    first, early_end, slow, fast, _, slowest, end = to_log_line_rows(
        {"log": [*log, stage_completed(0)]}
    )

    def ingest_and_get_alerts(*lines):
        source = write_tables(tmp_path / "source", {LOG_LINES: lines})
        alerts = stream_skew_alerts(spark, source, state_dir=tmp_path / "state")
        return values(alerts, "skew_factor")

    assert ingest_and_get_alerts(first, slow, fast) == []
    assert ingest_and_get_alerts(end) == [10.0]
    assert ingest_and_get_alerts(slowest) == [9.0]
    assert ingest_and_get_alerts(early_end) == []


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not (tmp_path / f"state/checkpoint/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    source = write_tables(
        tmp_path / "source", {LOG_LINES: to_log_line_rows({"a": [task_end(0, 10)]})}
    )
    options = {
        "state_dir": tmp_path / "state",
        "pace": TriggerOptions(interval="1 second"),
    }
    with ThreadPoolExecutor() as pool:
        future = pool.submit(stream_task_windows, spark, source, **options)
        try:
            wait_for_batch(0)
            staging_dir = write_tables(
                tmp_path, {LOG_LINES: to_log_line_rows({"b": [task_end(0, 20)]})}
            )
            for file in staging_dir.glob("*.parquet/*"):
                file.rename(source / file.relative_to(staging_dir))
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "task_count", "task_ms") == [(2, 30)]


def test_failed_batch_is_counted_once_after_retry(spark, tmp_path, monkeypatch):
    log = [task_end(0, 10), task_end(0, 10), task_end(0, 100), stage_completed(0)]
    source = write_tables(
        tmp_path / "source", {LOG_LINES: to_log_line_rows({"log": log})}
    )

    def raise_storage_error(*_):
        raise OSError("storage is full")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ResultTable, "publish", raise_storage_error)
        stream_skew_alerts(spark, source, state_dir=tmp_path / "state")
    alerts = stream_skew_alerts(spark, source, state_dir=tmp_path / "state")
    assert values(alerts, "task_count") == [3]


def test_change_log_compacts_old_batches_and_ignores_replays(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    random = Random(3)
    schema = "key int, amount bigint"
    batches = [(random.randrange(3), 2**n) for n in range(7)]
    log = ChangeLog(
        str(tmp_path), spark.createDataFrame([], schema).schema, sum_by_key, 2
    )
    assert values(log.read(spark)) == []
    (tmp_path / "1/1/3-3-unfinished").mkdir(parents=True)
    for batch_id, row in enumerate(batches):
        for _ in range(2):
            log.add(spark.createDataFrame([row], schema), batch_id)
    assert values(log.read(spark)) == values(
        sum_by_key(spark.createDataFrame(batches, schema))
    )
    batch_ranges = {file.split("/")[-2][:3] for file in log.read(spark).inputFiles()}
    assert batch_ranges == {"0-3", "4-5", "6-6"}
    assert {
        marker.parent.name[:3] for marker in tmp_path.rglob("_SUCCESS")
    } == batch_ranges


def test_persistent_checkpoint_requires_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="warehouse"):
        stream_application_upsert(spark, tmp_path, state_dir=tmp_path / "state")
