import re
from pathlib import Path

import pytest

from afterglow.cli.main import DATA_FAILED, REFUSED, SUCCEEDED, main
from afterglow.session import SESSION_SETTINGS
from afterglow.settings import parse_settings, read_settings
from afterglow.tables import APPLICATIONS, DIAGNOSIS, LEDGER, STAGES, TASKS
from tests.support.events import (
    to_file_bytes,
    collected,
    job_end,
    build_minimal_application_log,
)
from tests.support.tables import DAY, values, write_tables

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "afterglow.example.toml"
MINIMAL_CONFIG = "[warehouse]\nlocation = '/warehouse'\n"


@pytest.fixture
def run(spark, tmp_path, warehouse, monkeypatch):
    """Return a CLI runner that reuses the test Spark session without changing its config."""
    for key in list(SESSION_SETTINGS):
        monkeypatch.delitem(SESSION_SETTINGS, key)
    (tmp_path / "logs" / DAY).mkdir(parents=True)
    (tmp_path / "afterglow.toml").write_text(f"""
        warehouse = {{ database = "{warehouse.database}", location = "{warehouse.location}" }}
        clusters.main = {{ event_log_dir = "{tmp_path}/logs", use_date_subdir = true }}
        logs.collected = "{tmp_path}/collected"
        quality = {{ min_expected_records = 2, fail_on_issue = true }}
        """)
    monkeypatch.chdir(tmp_path)
    return lambda command: main(command.split())


def test_daily_workflow_end_to_end(run, spark, tmp_path, warehouse, capsys):
    failed_app_log = [
        *build_minimal_application_log("b"),
        job_end(0, result="JobFailed"),
    ]
    (tmp_path / "logs" / DAY / "a").write_bytes(
        to_file_bytes(build_minimal_application_log("a"))
    )
    (tmp_path / "logs" / DAY / "b").write_bytes(to_file_bytes(failed_app_log))

    assert run("setup") == SUCCEEDED
    assert run(f"check --date {DAY}") == DATA_FAILED
    assert run(f"load --date {DAY} --cluster main") == SUCCEEDED
    assert "2 logs in" in capsys.readouterr().out
    for command in (
        "check",
        "diagnose",
        "compact",
        "backfill spark_stages --task-statistics",
    ):
        assert run(f"{command} --date {DAY}") == SUCCEEDED
    assert values(warehouse.read(DIAGNOSIS), "app_id", "rule_id") == [
        ("b", "app_failed")
    ]
    assert (
        run(f"report stored_diagnoses --date {DAY} --set severities=CRITICAL,INFO")
        == SUCCEEDED
    )
    assert "The application failed" in capsys.readouterr().out
    assert values(warehouse.read(STAGES), "task_duration_max") == [50, 50]

    assert (
        run(f"report latest_apps --set limit=1 --output {tmp_path}/latest") == SUCCEEDED
    )
    assert values(spark.read.parquet(f"{tmp_path}/latest"), "app_id") == ["a"]
    assert run(f"export {tmp_path}/weekly --run-date {DAY}") == SUCCEEDED
    assert list((tmp_path / "weekly").glob("*.csv"))

    # This file is intentionally corrupt.
    (tmp_path / "logs" / DAY / "c.gz").write_bytes(b"not gzip")
    assert run(f"redo {DAY} --task-table") == DATA_FAILED
    assert "1 of 3 logs of main" in capsys.readouterr().err
    assert [
        warehouse.read(table).count() for table in (APPLICATIONS, TASKS, LEDGER)
    ] == [2, 2, 3]


def test_report_and_stream_read_raw_logs_from_collected_tables(run, tmp_path, capsys):
    write_tables(
        tmp_path / "collected",
        collected({"/logs/a": build_minimal_application_log("streamed")}),
    )
    assert run("report decode_events") == SUCCEEDED
    assert "SparkListenerTaskEnd" in capsys.readouterr().out
    assert run(f"stream stream_app_status --state-dir {tmp_path}/state") == SUCCEEDED
    assert "|streamed|FINISHED|" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "load --cluster west",
        "report latest_apps --set size=3",
        "report latest_apps --set limit=many",
        "report classify_log_files --cluster main",
        "--settings missing.toml setup",
    ],
)
def test_rejects_invalid_commands(run, command):
    assert run(command) == REFUSED


def test_list_command_does_not_require_settings(capsys):
    assert main(["list"]) == SUCCEEDED
    assert "search_sql_text [--set keyword=]" in capsys.readouterr().out


def test_example_config_is_valid_with_all_options_enabled():
    base_config = read_settings(EXAMPLE_CONFIG_PATH)
    assert (
        base_config.load.extraction.stock_fields
        and base_config.clusters[1].use_date_subdir
    )
    full_config = parse_settings(
        re.sub(r'(?m)^# (?=[\w".]+ = |    "|\])', "", EXAMPLE_CONFIG_PATH.read_text())
    )
    assert (full_config.load, full_config.quality) == (
        base_config.load,
        base_config.quality,
    )
    assert (
        full_config.files.max_depth == 3
        and full_config.spark
        and full_config.table_names
    )


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("", "needs a location"),
        (MINIMAL_CONFIG + "[config]\naudit_only = true", "unknown sections"),
        (MINIMAL_CONFIG + "[configs]\naudit = true", "no setting audit"),
        (MINIMAL_CONFIG + "[configs]\naudit_only = 'false'", "type bool"),
        (MINIMAL_CONFIG + "[configs]\ndeny_prefixes = 'spark.'", "list of strings"),
        (
            MINIMAL_CONFIG + "[clusters.main]\nuse_date_subdir = true",
            "needs event_log_dir",
        ),
        (MINIMAL_CONFIG + "[limits]\nmax_failure_rate = 5", "max_failure_rate"),
    ],
)
def test_rejects_invalid_settings(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_settings(text)
