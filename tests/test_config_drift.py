"""Tests for config drift. Runs are compared in blocks, whose boundaries must not affect the result."""

import re
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from afterglow.crosscheck import load_duckdb_sql
from afterglow.reports import configs
from afterglow.reports.configs import config_drift
from afterglow.sources.tables import Scope
from afterglow.tables import APPLICATIONS, CONFIGS
from tests.support.plans import (
    DISABLE_AUTO_BROADCAST_CONF,
    get_physical_plan,
    get_shuffle_row_counts,
)
from tests.support.session import settings
from tests.support.tables import (
    DAY,
    NOON,
    assert_same_rows,
    run_sql,
    values,
    write_tables,
)


def run(number: int, **more) -> dict:
    return {
        "app_id": f"run{number}",
        "app_name": "nightly",
        "start_time": number,
    } | more


def setting(number: int, key: str | None, value: str | None, **more) -> dict:
    return {"app_id": f"run{number}", "config_key": key, "config_value": value} | more


def test_shuffles_config_rows_twice_and_never_shuffles_diffs(spark, tmp_path):
    config_rows = [
        setting(n, f"key{key}", str(n)) for n in range(20) for key in range(10)
    ]
    source = write_tables(
        tmp_path, {APPLICATIONS: map(run, range(20)), CONFIGS: config_rows}
    )
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        drift_df = config_drift(spark, source)
        assert len(drift_df.collect()) == 190
    assert get_shuffle_row_counts(drift_df, "config_key") == [200, 200]
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*config_key", get_physical_plan(drift_df)
            )
        )
        == 1
    )


@pytest.mark.parametrize("day", [None, DAY])
def test_matches_reference_sql_with_small_blocks_and_slices(
    spark, tmp_path, monkeypatch, day
):
    rng, app_rows, config_rows = Random(3), [], []
    for number in range(80):
        dt = rng.choice([DAY, "2026-03-09", "2026-03-10"])
        app_rows.append(
            run(number, dt=dt, app_name=rng.choice("ab"), start_time=number // 3)
        )
        for _ in range(40 if number == 7 else rng.randrange(7)):
            key = rng.choice("klmno")
            value = rng.choice([None, "", "1", "2"])
            create_time = NOON + timedelta(rng.randrange(2))
            config_rows.append(
                setting(number, key, value, dt=dt, create_time=create_time)
            )
    source = write_tables(
        tmp_path, {APPLICATIONS: app_rows + app_rows[:9], CONFIGS: config_rows}
    )
    monkeypatch.setattr(configs, "RUNS_PER_BLOCK", 4)
    monkeypatch.setattr(configs, "MAX_WINDOW_ROWS", 24)
    _, expected = run_sql(source, load_duckdb_sql(config_drift))
    actual = config_drift(spark, source, scope=Scope(dt=day)).collect()
    assert_same_rows(actual, [row for row in expected if day in (None, row[1])])


def test_handles_empty_input_and_null_keys_and_timestamps(spark, tmp_path):
    source = write_tables(tmp_path, {APPLICATIONS: [], CONFIGS: []})
    assert config_drift(spark, source).count() == 0
    config_rows = [
        setting(0, None, "a"),
        setting(1, None, "b"),
        setting(1, None, "c", create_time=None),
    ]
    config_rows += [
        setting(2, "key", None, create_time=None),
        setting(3, "key", "d", app_id=None),
    ]
    app_rows = [*map(run, range(3)), run(3, app_id=None)]
    write_tables(source, {APPLICATIONS: app_rows, CONFIGS: config_rows})
    columns = ("app_id", "config_key", "change_type", "old_value", "new_value")
    assert values(config_drift(spark, source), *columns) == [
        ("run1", None, "changed", "a", "b"),
        ("run2", None, "removed", "b", None),
        ("run2", "key", "added", None, None),
    ]


def test_partition_size_is_bounded_with_many_keys_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def spy_differences(sliced_df):
        max_partition_sizes.extend(
            sliced_df.groupBy("block", "slice").count().agg(F.max("count")).first()
        )
        return original_differences(sliced_df)

    config_rows = [setting(0, "key0", f"{i:04}") for i in range(1000)]
    config_rows += [setting(1, f"key{key}", "0999") for key in range(1000)]
    source = write_tables(
        tmp_path, {APPLICATIONS: [run(0), run(1)], CONFIGS: config_rows}
    )
    max_partition_sizes = []
    original_differences = configs._differences
    monkeypatch.setattr(configs, "_differences", spy_differences)
    monkeypatch.setattr(configs, "MAX_WINDOW_ROWS", 100)
    assert values(config_drift(spark, source), "change_type") == ["added"] * 999
    assert max(max_partition_sizes) < 150
