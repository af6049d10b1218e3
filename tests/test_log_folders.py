"""Tests for listing and reading event log files on disk."""

import gzip
import os
import uuid
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError

from afterglow.plans.daily_load import load
from afterglow.sources.event_fields import JOB_START, select_event_fields
from afterglow.sources.folders import Cluster, LogFolders
from afterglow.sources.listing import FileRules
from afterglow.sources.tables import Scope
from afterglow.storage import FileEntry
from tests.support.events import app_start, to_file_bytes, job_start
from tests.support.session import settings
from tests.support.tables import DAY, values

DAY_SCOPE = Scope(dt=DAY)


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "event logs"


def write_file(
    path: Path, content: bytes = b"line\n", modified: str = f"{DAY}T12:00"
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = datetime.fromisoformat(modified).replace(tzinfo=UTC).timestamp()
    os.utime(path, (mtime, mtime))


def to_relative_path(path: str) -> str:
    return path.partition("event logs/")[2]


def get_selected_paths(logs: LogFolders) -> list[str]:
    return [
        to_relative_path(path) for path in values(logs.pick(DAY_SCOPE), "file_path")
    ]


def read(logs: LogFolders, files_df=None) -> dict[str, list[str] | None]:
    """Map each log's relative path to its ordered lines, or to None if the read failed."""
    files_df = logs.pick(DAY_SCOPE) if files_df is None else files_df
    rows = logs.lines(files_df).orderBy("line_no").collect()
    with logs.parse(files_df, select_event_fields([JOB_START])) as (results_df, _):
        return {
            to_relative_path(path): (
                None if error else [row.line for row in rows if row.file_path == path]
            )
            for path, error in values(results_df, "file_path", "io_error")
        }


def test_selects_date_directory_regardless_of_mtime(spark, root):
    write_file(root / "2026/03/08/late", modified="2026-03-09T01:00")
    write_file(root / "2026/03/08/running.inprogress")
    write_file(root / "2026/03/08/below/nested")
    write_file(root / "elsewhere")
    cluster = Cluster(
        "main", str(root), use_date_subdir=True, date_dir_format="yyyy/MM/dd"
    )
    assert get_selected_paths(LogFolders(spark, [cluster])) == ["2026/03/08/late"]
    mtime_logs = LogFolders(spark, [cluster], scan_mode="mtime")
    assert get_selected_paths(mtime_logs) == ["2026/03/08/below/nested", "elsewhere"]


def test_falls_back_to_utc_mtime_when_date_directory_has_no_eligible_logs(spark, root):
    write_file(root / DAY / "running.inprogress")
    write_file(root / "first", modified=f"{DAY}T00:00")
    write_file(root / "a/b/last", modified=f"{DAY}T23:59:59")
    write_file(root / "next", modified="2026-03-09T00:00")
    assert get_selected_paths(
        LogFolders(spark, [Cluster("main", f"{root}/", True)])
    ) == ["a/b/last", "first"]


def test_filters_logs_by_filename_and_depth(spark, root):
    for suffix in ("_1", "_2.tmp", "_3.inprogress"):
        write_file(
            root / f"application_1772928000000{suffix}", modified="2020-01-01T00:00"
        )
    write_file(root / "application_1772927999999_4")
    write_file(root / "deep/application_1772928000000_5")
    rules = FileRules(skip_inprogress=False, exclude_pattern=r"\.tmp$", max_depth=0)
    logs = LogFolders(spark, [Cluster("main", str(root))], rules, scan_mode="filename")
    assert get_selected_paths(logs) == [
        "application_1772928000000_1",
        "application_1772928000000_3.inprogress",
    ]


def test_reads_each_cluster_from_its_own_directory(spark, root):
    write_file(root / "north" / DAY / "a", b"of north")
    write_file(root / "south" / "b", b"of south")
    clusters = [
        Cluster("north", str(root / "north"), True),
        Cluster("south", str(root / "south")),
    ]
    logs = LogFolders(spark, clusters)
    assert read(logs) == {f"north/{DAY}/a": ["of north"], "south/b": ["of south"]}
    assert values(logs.pick(Scope(dt=DAY, cluster="south")), "cluster_name") == [
        "south"
    ]
    for scope in (Scope(dt=DAY, cluster="west"), Scope()):
        with pytest.raises(ValueError):
            logs.pick(scope)


def test_preserves_line_order_across_input_splits(spark, root):
    write_file(
        root / "huge",
        to_file_bytes(f"{job_start(job_id)}\nno event" for job_id in range(3000)),
    )
    logs = LogFolders(spark, [Cluster("main", str(root))])
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}),
        logs.parse(logs.pick(DAY_SCOPE), select_event_fields([JOB_START])) as (
            results_df,
            events_df,
        ),
    ):
        assert [job_id for _, job_id in values(events_df, "line_no", "job_id")] == list(
            range(3000)
        )
        assert values(results_df, "io_error") == [None]


def test_read_errors_are_isolated_per_file(spark, root):
    # These files are intentionally corrupted.
    write_file(root / "odd 100%+é", b"\xef\xbb\xbfa\r\n\xff\nb")
    write_file(root / "whole.gz", gzip.compress(b"a\nb\n"))
    write_file(root / "cut.gz", gzip.compress(b"a\nb\n" * 999)[:-9])
    for name in ("vanishes", "vanishes.gz", "shrinks"):
        write_file(
            root / name,
            gzip.compress(b"a\n") if name.endswith(".gz") else b"line\n" * 9,
        )
    logs = LogFolders(spark, [Cluster("main", str(root))])
    files_df = logs.pick(DAY_SCOPE)
    write_file(root / "shrinks")
    write_file(root / "appears")
    for name in ("vanishes", "vanishes.gz"):
        (root / name).unlink()
    failed_files = dict.fromkeys(["cut.gz", "vanishes", "vanishes.gz", "shrinks"])
    assert read(logs, files_df) == {
        "odd 100%+é": ["a\r", "b"],
        "whole.gz": ["a", "b"],
        **failed_files,
    }
    with logs.parse(files_df, select_event_fields([JOB_START])) as (results_df, _):
        errors = {
            to_relative_path(log.file_path): log.io_error
            for log in results_df.collect()
        }
    assert (
        "FileNotFoundException" in errors["vanishes"] and "EOFError" in errors["cut.gz"]
    )
    assert errors["shrinks"] == "the file was listed with 45 bytes but now has 5"


def test_streams_small_and_large_gzip_files_through_hadoop_filesystem(spark, root):
    rng, mount_table = Random(1), uuid.uuid4().hex
    lines = [rng.randbytes(500).hex() for _ in range(3000)]
    write_file(root / "small.gz", gzip.compress(b"a\nb\n"))
    write_file(root / "large.gz", gzip.compress(to_file_bytes(lines)))
    write_file(root / "_hidden.gz", gzip.compress(b"c"))
    write_file(root / "cut.gz", gzip.compress(to_file_bytes(lines))[:-2])
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.t{mount_table}.link./mount", root.parent.as_uri()
    )
    logs = LogFolders(
        spark, [Cluster("main", f"viewfs://t{mount_table}/mount/{root.name}")]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = read(logs)
    assert actual == {
        "small.gz": ["a", "b"],
        "large.gz": lines,
        "_hidden.gz": ["c"],
        "cut.gz": None,
    }


def test_unconfigured_filesystem_raises_instead_of_reporting_corruption(spark):
    with pytest.raises(Py4JJavaError, match="No FileSystem"):
        LogFolders(spark, [Cluster("main", "unheard://of/logs")]).pick(DAY_SCOPE)


@pytest.mark.parametrize("others", [0, 520])
def test_reads_file_touched_after_listing_regardless_of_file_count(
    spark, root, monkeypatch, others
):
    monkeypatch.setattr("afterglow.scratch.PAGE_ROWS", 200)
    for name in ("touched", *map(str, range(others))):
        write_file(root / name)
    logs = LogFolders(spark, [Cluster("main", str(root))])
    files_df = logs.pick(DAY_SCOPE)
    write_file(root / "touched", modified="2026-03-20T00:00")
    with logs.parse(files_df, select_event_fields([JOB_START])) as (results_df, _):
        assert values(results_df, "io_error") == [None] * (others + 1)


def test_small_files_are_batched_into_listing_and_read_tasks(spark, root):
    for job_id in range(700):
        write_file(root / DAY / str(job_id), to_file_bytes([job_start(job_id)]))
    logs = LogFolders(spark, [Cluster("main", str(root), use_date_subdir=True)])
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with logs.parse(logs.pick(DAY_SCOPE), select_event_fields([JOB_START])) as (
            _,
            events_df,
        ):
            assert values(events_df, "job_id") == list(range(700))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 3 * sc.defaultParallelism
    assert spark.conf.getAll == original_conf | {
        "spark.sql.variant.allowDuplicateKeys": "true"
    }


def test_date_directory_walk_lists_only_files_skipped_by_spark_scan(
    spark, root, monkeypatch
):
    def record_file_entry(path, *args):
        walked_paths.append(to_relative_path(path).removeprefix(f"[a]/{DAY}/"))
        return FileEntry(path, *args)

    date_dir, walked_paths = root / "[a]" / DAY, []
    scanned_paths = ["a", "b.gz", "odd 100%+é", "two\nlines"]
    skipped_paths = [".dotted", "_underlined", "empty", "eventlog_v2_a/events_1_a"]
    for name in (*scanned_paths, *skipped_paths, "below=1/nested"):
        write_file(date_dir / name, b"" if name == "empty" else name.encode())
    monkeypatch.setattr("afterglow.storage.FileEntry", record_file_entry)
    monkeypatch.setattr("afterglow.storage._PATHS_PER_CALL", 4)
    cluster = Cluster("main", str(date_dir.parent), use_date_subdir=True)
    files_df = LogFolders(spark, [cluster]).pick(DAY_SCOPE)
    assert sorted(walked_paths) == skipped_paths
    mtime_files_df = LogFolders(spark, [cluster], scan_mode="mtime").pick(DAY_SCOPE)
    assert files_df.count() == len(scanned_paths) + len(skipped_paths)
    assert files_df.exceptAll(mtime_files_df).isEmpty()


def test_empty_and_hidden_files_are_loaded_and_recorded_in_ledger(
    spark, root, warehouse
):
    write_file(root / "empty", b"")
    write_file(root / ".dotted 100%", to_file_bytes([app_start("dotted")]))
    write_file(root / "_folder/_underlined", to_file_bytes([app_start("underlined")]))
    write_file(root / "_folder/[glob]*", to_file_bytes([app_start("bracketed")]))
    run = load(LogFolders(spark, [Cluster("main", str(root))]), warehouse, DAY_SCOPE)
    app_ids = ["bracketed", "dotted", "underlined", "unknown"]
    assert values(run.entries, "app_id", "status") == [
        (app_id, "SUCCESS") for app_id in app_ids
    ]


def test_rolling_log_parts_are_read_as_single_log(spark, root):
    write_file(
        root / "eventlog_v2_a/events_1_a", b"1\n2\n", modified="2026-03-01T00:00"
    )
    write_file(root / "eventlog_v2_a/events_2_a.gz", gzip.compress(b"3\n"))
    write_file(root / "eventlog_v2_a/events_10_a", b"4\n")
    write_file(root / "eventlog_v2_a/appstatus_a", b"")
    write_file(root / "eventlog_v2_running/events_1_running")
    write_file(root / "eventlog_v2_running/appstatus_running.inprogress", b"")
    write_file(root / "eventlog_v2_damaged/events_1_damaged")
    write_file(root / "eventlog_v2_damaged/events_2_damaged.gz", b"not gzip")
    actual = read(LogFolders(spark, [Cluster("main", str(root))]))
    assert actual == {
        "eventlog_v2_a": ["1", "2", "3", "4"],
        "eventlog_v2_damaged": None,
    }


def test_date_without_logs_returns_empty_result(spark, root):
    root.mkdir()
    assert read(LogFolders(spark, [Cluster("main", str(root))])) == {}
