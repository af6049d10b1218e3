"""Test report parameters, scopes, and reports whose results cannot be expressed in SQL."""

import csv
from collections import Counter

import pytest

from afterglow.cli.registry import REPORTS
from afterglow.plans.export import COLUMN_HEADERS, daily_report_export
from afterglow.plans.quality import QualityFailure, QualityRules, quality_gate
from afterglow.reports import (
    applications,
    configs,
    health,
    log_files,
    sql_executions,
    stages,
    trends,
)
from afterglow.sources.tables import Scope
from afterglow.tables import APPLICATIONS, LEDGER, SQL_EXECUTIONS
from tests.support.tables import DAY, assert_same_rows, read_rows, values, write_tables


@pytest.mark.parametrize(
    "name",
    [
        "day_status_summary",
        "app_overview",
        "scan_log_directory",
        "approx_weekly_active_users",
        "cluster_peak_cores",
        "config_drift",
        "wasted_task_time",
        "failure_streaks",
        "runtime_regressions",
        "volume_change_alerts",
    ],
)
def test_scoped_report_matches_filtered_full_report(spark, data_dir, name):
    all_rows = (
        REPORTS[name](spark, data_dir / "sf0.01")
        .withColumnRenamed("start_day", "dt")
        .collect()
    )
    day, cluster = max((row.dt, row.cluster_name) for row in all_rows)
    scoped_df = REPORTS[name](
        spark, data_dir / "sf0.01", scope=Scope(dt=day, cluster=cluster)
    )
    expected = [row for row in all_rows if (row.dt, row.cluster_name) == (day, cluster)]
    assert_same_rows(scoped_df.collect(), expected)


def test_missing_day_triggers_volume_alert(spark, tmp_path):
    source = write_tables(tmp_path, {APPLICATIONS: [{}], LEDGER: []})
    alerts = health.volume_change_alerts(spark, source, scope=Scope(dt="2026-03-09"))
    assert values(alerts, "app_count", "change_pct", "alert") == [(0, -100.0, True)]


@pytest.mark.parametrize(
    "report, order",
    [
        (stages.skewed_stages, ["dt", "skew_factor"]),
        (applications.long_running_apps, ["dt", "duration_ms"]),
        (sql_executions.failed_sql_executions, ["start_time"]),
    ],
)
def test_reports_are_sorted_in_descending_order(spark, mixed_tables, report, order):
    keys = [
        [row[name] for name in order] for row in report(spark, mixed_tables).collect()
    ]
    non_null_keys = [key for key in keys if None not in key]
    assert keys[: len(non_null_keys)] == sorted(non_null_keys, reverse=True)


def test_sql_search_matches_keyword_literally(spark, tmp_path):
    texts = ["a '%_\\ b", "a 'xy\\ b", None]
    source = write_tables(
        tmp_path, {SQL_EXECUTIONS: [{"sql_text": text} for text in texts]}
    )
    result = sql_executions.search_sql_text(spark, source, keyword="'%_\\")
    assert values(result, "sql_text") == texts[:1]


def test_parameters_filter_reports(spark, mixed_tables):
    by_app_df = configs.app_config_listing(spark, mixed_tables, app_id="hot")
    assert set(values(by_app_df, "app_id")) == {"hot"}
    by_key_df = configs.apps_by_config_key(spark, mixed_tables, keys=["java.version"])
    assert set(values(by_key_df, "config_key")) == {"java.version"}
    recent_df = trends.recent_app_counts(
        spark, mixed_tables, run_date="2026-03-09", days=1
    )
    assert min(values(recent_df, "dt")) == DAY
    assert (
        max(values(applications.latest_apps(spark, mixed_tables, limit=2), "rank_no"))
        == 2
    )
    with pytest.raises(ValueError):
        log_files.select_files_by_name_date(
            spark, mixed_tables, target_date="2026/03/09"
        )


def test_sample_is_subset_of_stored_rows(spark, mixed_tables):
    sample = health.sample_app_rows(spark, mixed_tables)
    columns = [name for name in sample.columns if name != "sample_no"]
    stored = [
        tuple(row[name] for name in columns)
        for row in read_rows(mixed_tables, APPLICATIONS)
    ]
    assert Counter(values(sample, *columns)) <= Counter(stored)
    group_sizes = Counter(row[:2] for row in stored)
    expected = [
        (*key, n + 1) for key, size in group_sizes.items() for n in range(min(size, 10))
    ]
    assert values(sample, "dt", "cluster_name", "sample_no") == sorted(expected)


def test_errors_are_grouped_by_normalized_signature(spark, tmp_path):
    failed = {"status": "FAILED", "duration_ms": 5}
    rows = [
        failed | {"error_message": "No table a.b", "dt": "2026-03-01"},
        failed | {"error_message": "No table c.d\n\tat a.B.c(B.scala:1)"},
        failed | {"error_message": "No table c.d", "duration_ms": None},
        failed,
        {"status": "SUCCEEDED", "error_message": "No table a.b"},
    ]
    source = write_tables(tmp_path, {SQL_EXECUTIONS: rows})
    assert values(sql_executions.sql_error_signatures(spark, source)) == [
        ("main", None, 1, 1, 5, DAY, DAY),
        ("main", "No table ?", 3, 2, 10, "2026-03-01", DAY),
    ]


def test_export_preserves_headers_and_row_order(spark, mixed_tables, tmp_path):
    report = daily_report_export(
        spark, mixed_tables, run_date=DAY, folder=tmp_path / "report"
    )
    (file,) = (tmp_path / "report").glob("*.csv")
    headers, *rows = csv.reader(file.read_text(encoding="utf-8").splitlines())
    assert rows and headers == list(COLUMN_HEADERS.values())
    expected = sorted(
        values(report, "dt", "cluster_name"), key=lambda row: row[0], reverse=True
    )
    assert [tuple(row[:2]) for row in rows] == expected


def test_quality_rules_can_be_enabled_configured_and_enforced(spark, tmp_path):
    source = write_tables(tmp_path, {APPLICATIONS: [{}, {}], LEDGER: []})
    lenient = QualityRules(
        ("min_expected_records",), min_expected_records=2, fail_on_issue=True
    )
    result = quality_gate(spark, source, rules=lenient)
    assert values(result, "rule_name", "day_passed") == [("min_expected_records", True)]
    strict = QualityRules(
        ("null_check",), required_columns=("app_user",), fail_on_issue=True
    )
    with pytest.raises(QualityFailure, match="null_check: 2"):
        quality_gate(spark, source, rules=strict)
    with pytest.raises(QualityFailure, match="nothing"):
        quality_gate(spark, source, scope=Scope(dt="2026-03-09"), rules=lenient)
    with pytest.raises(ValueError):
        QualityRules(enabled=("spelling",))
