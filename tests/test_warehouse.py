from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from afterglow.plans.maintenance import compact, create_warehouse, initialize_warehouse
from afterglow.reports.applications import day_status_summary
from afterglow.sources.tables import Scope
from afterglow.tables import APPLICATIONS, CONFIGS, JOBS
from afterglow.warehouse import catalog, layout
from afterglow.warehouse.catalog import Warehouse
from tests.support.plans import get_physical_plan
from tests.support.session import settings
from tests.support.tables import DAY, NOON, create_dataframe, values, write_tables

NEXT_DAY = "2026-03-09"


@pytest.fixture
def apps(spark):
    return lambda *rows: create_dataframe(spark, APPLICATIONS, rows)


@pytest.fixture
def arranged(monkeypatch) -> list:
    """Capture each write's DataFrame after it is partitioned for the output files."""

    def layout_spy(*args):
        writes.append(layout.arranged_in_files(*args))
        return writes[-1]

    writes = []
    monkeypatch.setattr(catalog, "arranged_in_files", layout_spy)
    return writes


def list_data_files(warehouse, table, day="*") -> set[Path]:
    warehouse_dir = Path(warehouse.location.removeprefix("file:"))
    return set(warehouse_dir.glob(f"{table.name}.parquet/dt={day}/*.parquet"))


def test_upsert_replaces_matching_keys_and_preserves_other_rows(warehouse, apps):
    other_rows = [
        {"app_id": "twice"},
        {"app_id": "twice"},
        {"cluster_name": "other"},
        {"dt": NEXT_DAY},
    ]
    warehouse.append(
        APPLICATIONS, apps({"status": "RUNNING"}, {"status": "RUNNING"}, *other_rows)
    )
    next_day_files = list_data_files(warehouse, APPLICATIONS, NEXT_DAY)
    for _ in range(2):
        warehouse.upsert(APPLICATIONS, apps({"status": "FINISHED"}, {"app_id": "new"}))
    assert values(
        warehouse.read(APPLICATIONS), "dt", "cluster_name", "app_id", "status"
    ) == [
        (DAY, "main", "app", "FINISHED"),
        (DAY, "main", "new", None),
        (DAY, "main", "twice", None),
        (DAY, "main", "twice", None),
        (DAY, "other", "app", None),
        (NEXT_DAY, "main", "app", None),
    ]
    assert list_data_files(warehouse, APPLICATIONS, NEXT_DAY) == next_day_files


def test_create_time_is_set_in_utc(warehouse, apps):
    (create_time,) = values(warehouse.upsert(APPLICATIONS, apps({})), "create_time")
    assert abs(create_time.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(
        minutes=10
    )


def test_columns_are_matched_by_name(warehouse, apps):
    df = apps({"app_name": "name", "app_user": "user"})
    warehouse.append(
        APPLICATIONS, df.select(df.columns[::-1]).withColumn("extra", F.lit(1))
    )
    assert values(warehouse.read(APPLICATIONS)) == values(df)
    with pytest.raises(ValueError, match="app_user"):
        warehouse.append(APPLICATIONS, df.drop("app_user"))


@pytest.mark.parametrize(
    "rows, files", [(0, 1), (199_999, 1), (200_000, 2), (10**9, 40)]
)
def test_one_file_per_full_hundred_thousand_rows(rows, files):
    assert layout.file_count(rows, APPLICATIONS.max_files) == files


def test_each_partition_has_expected_number_of_snappy_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 100)
    sizes = {"2026-03-01": 1, "2026-03-02": 199, "2026-03-03": 350, "2026-03-04": 2500}
    rows = [
        {"dt": day, "config_key": str(n)}
        for day, size in sizes.items()
        for n in range(size)
    ]
    with settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        warehouse.upsert(CONFIGS, create_dataframe(spark, CONFIGS, rows[::2]))
        warehouse.upsert(CONFIGS, create_dataframe(spark, CONFIGS, rows[1::2]))
    files = list_data_files(warehouse, CONFIGS)
    file_counts = Counter(file.parent.name for file in files)
    assert [file_counts[f"dt={day}"] for day in sizes] == [1, 1, 3, CONFIGS.max_files]
    for file in files:
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_drop_day_permanently_deletes_partition_data(spark, warehouse, apps):
    warehouse.drop_day(JOBS, DAY)
    warehouse.append(APPLICATIONS, apps({"app_id": "old"}, {"dt": NEXT_DAY}))
    for _ in range(2):
        warehouse.drop_day(APPLICATIONS, DAY)
    assert warehouse.days(APPLICATIONS) == {NEXT_DAY}
    assert values(day_status_summary(spark, warehouse.location), "dt") == [NEXT_DAY]
    warehouse.append(APPLICATIONS, apps({"app_id": "new"}))
    assert values(warehouse.read_days(APPLICATIONS, [DAY]), "app_id") == ["new"]


def test_tables_are_recovered_without_metastore(spark, warehouse, apps):
    warehouse.append(APPLICATIONS, apps({"app_id": "earlier"}))
    reopened = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    reopened.upsert(APPLICATIONS, apps({"app_id": "later"}))
    assert values(reopened.read(APPLICATIONS), "app_id") == ["earlier", "later"]


def test_upsert_into_externally_created_table_requires_dynamic_overwrite(spark):
    spark.sql("CREATE DATABASE inherited")
    spark.sql(
        """CREATE TABLE inherited.jobs (app_id string, cluster_name string, job_id int,
        status string, submission_time bigint, completion_time bigint, duration_ms bigint,
        stage_count int, create_time timestamp, dt string) USING parquet PARTITIONED BY (dt)"""
    )
    warehouse = Warehouse(spark, "inherited", table_names={JOBS.name: "jobs"})
    warehouse.append(
        JOBS, create_dataframe(spark, JOBS, [{"job_id": 1, "dt": NEXT_DAY}])
    )
    df = create_dataframe(spark, JOBS, [{"job_id": 2}])
    with pytest.raises(ValueError, match="dynamic"):
        warehouse.upsert(JOBS, df)
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.upsert(JOBS, df)
    assert values(warehouse.read(JOBS), "cluster_name", "job_id") == [
        ("main", 1),
        ("main", 2),
    ]


def test_names_and_locations_are_safe_from_sql_injection(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, "meta`; DROP")
    warehouse = Warehouse(spark, "quoted_location", tmp_path / "it's here")
    initialize_warehouse(warehouse)
    warehouse.append(JOBS, create_dataframe(spark, JOBS, [{"job_id": 1}]))
    assert len(list_data_files(warehouse, JOBS)) == 1


def test_in_place_compaction_rewrites_only_scoped_partitions(warehouse, apps):
    reloaded = {"create_time": NOON + timedelta(1), "status": "FINISHED"}
    warehouse.append(
        APPLICATIONS, apps({"app_name": "stale"}, {"dt": NEXT_DAY}, {"dt": NEXT_DAY})
    )
    warehouse.append(APPLICATIONS, apps(reloaded))
    for _ in range(2):
        compact(warehouse, warehouse, [APPLICATIONS], Scope(dt=DAY))
    actual = values(warehouse.read(APPLICATIONS), "dt", "app_name", "status")
    assert actual == [
        (DAY, None, "FINISHED"),
        (NEXT_DAY, None, None),
        (NEXT_DAY, None, None),
    ]
    assert len(list_data_files(warehouse, APPLICATIONS, DAY)) == 1
    with pytest.raises(ValueError, match="whole"):
        compact(warehouse, warehouse, [APPLICATIONS], Scope(cluster="main"))


def test_compaction_shuffles_and_sorts_rows_once(
    warehouse, tmp_path, arranged, monkeypatch
):
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 100)
    rows = [{"job_id": job_id, "status": "RUNNING"} for job_id in [None, *range(398)]]
    rows += [
        {"job_id": None, "status": "SUCCEEDED"},
        {"job_id": 0, "status": None, "create_time": NOON + timedelta(1)},
        {"job_id": 1, "status": "SUCCEEDED", "create_time": None},
        {"job_id": 2, "status": "FAILED", "submission_time": 1},
        {"job_id": 3, "status": "RUNNING"},
    ]
    source = write_tables(tmp_path / "source", {JOBS: rows, CONFIGS: []})
    assert compact(source, warehouse, [JOBS, CONFIGS]) == [(JOBS, DAY, 404, 399)]
    deduplicated_rows = [(None, "SUCCEEDED"), (0, None), (1, "RUNNING"), (2, "FAILED")]
    other_rows = [(job_id, "RUNNING") for job_id in range(3, 398)]
    assert (
        values(warehouse.read(JOBS), "job_id", "status")
        == deduplicated_rows + other_rows
    )
    assert len(list_data_files(warehouse, JOBS)) == 3
    plan = get_physical_plan(*arranged)
    assert (
        plan.count("Exchange ") == plan.count("Sort [") == plan.count("FileScan") == 1
    )


@pytest.mark.parametrize("repeats", [[0] * 45, [0] * 1000, range(1000)])
def test_duplicates_do_not_inflate_write_partitions(
    warehouse, tmp_path, monkeypatch, repeats
):
    def latest_per_key_spy(df, key):
        partition_sizes.extend(df.rdd.glom().map(len).collect())
        return latest_per_key(df, key)

    partition_sizes = []
    latest_per_key = layout.latest_per_key
    monkeypatch.setattr(layout, "latest_per_key", latest_per_key_spy)
    monkeypatch.setattr(layout, "ROWS_PER_FILE", 200)
    monkeypatch.setattr("afterglow.plans.maintenance.MAX_COPIES", 10)
    rows = [{"job_id": job_id} for job_id in [*range(1000), *repeats]]
    rows += [{"job_id": n % 100, "dt": NEXT_DAY} for n in range(102)]
    compact(write_tables(tmp_path / "source", {JOBS: rows}), warehouse, [JOBS])
    assert sum(partition_sizes) == 1000 + 102
    assert Counter(values(warehouse.read(JOBS), "dt")) == {DAY: 1000, NEXT_DAY: 100}
    assert len(list_data_files(warehouse, JOBS, DAY)) == 5


def test_create_warehouse_is_idempotent(spark, warehouse, data_dir):
    first, second = (
        values(create_warehouse(spark, data_dir / "sf0.001", warehouse=warehouse))
        for _ in range(2)
    )
    assert first == second and len(first) == 12
