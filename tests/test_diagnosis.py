import json

import pytest

from afterglow.crosscheck import load_duckdb_sql
from afterglow.functions.numbers import GIGABYTE, MEGABYTE
from afterglow.plans.diagnosis import diagnose_applications, suggest_tuning
from afterglow.reports.findings import findings
from afterglow.sources.tables import Scope
from afterglow.tables import APPLICATIONS, CONFIGS, DIAGNOSIS, EXECUTORS, STAGES
from tests.support.tables import assert_same_rows, run_sql, values, write_tables

HEALTHY_METRICS = {
    "status": "FINISHED",
    "spark_version": "3.5.1",
    "executor_count": 2,
    "stage_id": 0,
    "num_tasks": 200,
    "num_failed_tasks": 0,
    "skew_factor": 1.5,
    "input_skew_factor": 1.0,
    "shuffle_read_bytes": 0,
    "peak_memory_max": 512 * MEGABYTE,
    "executor_id": "1",
    "total_cores": 4,
    "max_memory_mb": 8192,
}
SKEW_THRESHOLD_KEY = "sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
SKEWED_METRICS = {"skew_factor": 9.0, "input_skew_factor": 8.0}


def setting(name: str, value: str) -> dict:
    return {"config_key": f"spark.{name}", "config_value": value}


# Case name -> (overrides for HEALTHY_METRICS, expected tuning suggestion).
CASES = {
    "healthy": ({}, None),
    "old and uneven": (
        SKEWED_METRICS | {"spark_version": "3.1.3"},
        ("tune_adaptive_execution", "true"),
    ),
    "uneven": (SKEWED_METRICS, ("tune_skew_threshold", "64m")),
    "splitting late": (
        SKEWED_METRICS | setting(SKEW_THRESHOLD_KEY, "1G"),
        ("tune_skew_threshold", "64m"),
    ),
    "splitting early": (SKEWED_METRICS | setting(SKEW_THRESHOLD_KEY, "16m"), None),
    "splitting early, in bytes": (
        SKEWED_METRICS | setting(SKEW_THRESHOLD_KEY, "16777216"),
        None,
    ),
    "straggling": ({"skew_factor": 9.0}, ("tune_speculation", "true")),
    "already speculating": (
        {"skew_factor": 9.0} | setting("speculation", " TRUE"),
        None,
    ),
    "large shuffle": (
        {"shuffle_read_bytes": 200 * GIGABYTE},
        ("tune_more_partitions", "1600"),
    ),
    "tiny shuffle": (
        {"shuffle_read_bytes": MEGABYTE, "spark_version": "2.4.8"},
        ("tune_fewer_partitions", "8"),
    ),
    "hungry": ({"peak_memory_max": 3 * GIGABYTE}, ("tune_more_memory", "25g")),
    "modest": ({"peak_memory_max": 10 * MEGABYTE}, ("tune_less_memory", "2g")),
    "narrow": ({"num_tasks": 1}, ("tune_fewer_executors", "1")),
    "hungry and fed": (
        {"peak_memory_max": 3 * GIGABYTE} | setting("executor.memory", "32G"),
        None,
    ),
    "narrow and small": ({"num_tasks": 1} | setting("executor.instances", "0"), None),
    "flaky": (
        {"num_failed_tasks": 11, "status": "FAILED"},
        ("tune_failure_exclusion", "true"),
    ),
}


@pytest.fixture(scope="module")
def advice(spark, tmp_path_factory):
    rows = [
        HEALTHY_METRICS | overrides | {"app_id": name}
        for name, (overrides, _) in CASES.items()
    ]
    tables = dict.fromkeys((APPLICATIONS, STAGES, EXECUTORS, CONFIGS), rows * 2)
    return suggest_tuning(
        spark, write_tables(tmp_path_factory.mktemp("tuning"), tables)
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_suggests_expected_tuning(advice, name):
    actual = [
        (row.rule_id, row.suggested_value) for row in advice if row.app_id == name
    ]
    assert actual == list(filter(None, CASES[name][1:]))


def test_suggestion_includes_config_key_and_supporting_metrics(advice):
    (row,) = (row for row in advice if row.app_id == "flaky")
    assert row.severity == "CRITICAL"
    assert row.suggestion == "Set spark.excludeOnFailure.enabled=true (now unset)."
    assert json.loads(row.diagnosis_detail) == {"failed_tasks": 11, "tasks": 200}


def test_diagnosis_is_idempotent_and_preserves_tuning_suggestions(
    spark, mixed_tables, warehouse
):
    columns, expected = run_sql(mixed_tables, load_duckdb_sql(findings))
    suggestion_count = suggest_tuning(spark, mixed_tables, warehouse=warehouse).count()
    for _ in range(2):
        findings_df = diagnose_applications(spark, mixed_tables, warehouse=warehouse)
        assert_same_rows(findings_df.select(columns).collect(), expected)
    stored_rows = warehouse.read(DIAGNOSIS).collect()
    assert len(stored_rows) == len(expected) + suggestion_count
    for row in stored_rows:
        assert row.rule_desc and row.suggestion and json.loads(row.diagnosis_detail)


def test_deletes_stale_findings_only_within_scope(spark, tmp_path, warehouse):
    apps = [{}, {"cluster_name": "other"}, {"dt": "2026-03-01"}]
    for status, scope in (("FAILED", Scope()), ("FINISHED", Scope(cluster="main"))):
        tables = {APPLICATIONS: [app | {"status": status} for app in apps], STAGES: []}
        source = write_tables(tmp_path / status, tables)
        diagnose_applications(spark, source, scope=scope, warehouse=warehouse)
    assert values(warehouse.read(DIAGNOSIS), "cluster_name") == ["other"]
