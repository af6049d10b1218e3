"""Test loading an event log written by Spark in its default format."""

import os
import subprocess
import sys
from datetime import UTC
from pathlib import Path

import pyspark

from afterglow.entities.extraction import Extraction
from afterglow.functions.redaction import REDACTED
from afterglow.plans.daily_load import LoadOptions, load_day
from afterglow.reports.sql_executions import plan_operator_usage
from afterglow.sources.folders import Cluster, LogFolders
from afterglow.tables import APPLICATIONS, CONFIGS, JOBS, SQL_EXECUTIONS, STAGES, TASKS
from tests.support.tables import DAY, NOON, values

APPLICATION_SCRIPT = Path(__file__).parent / "support" / "logged_application.py"


def test_real_event_log_populates_all_tables(spark, tmp_path, warehouse):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    command = [sys.executable, "-P", APPLICATION_SCRIPT, log_dir, tmp_path / "output"]
    subprocess.run(command, check=True, capture_output=True, timeout=300, cwd=tmp_path)
    for file in log_dir.rglob("*"):
        os.utime(file, (NOON.replace(tzinfo=UTC).timestamp(),) * 2)

    options = LoadOptions(
        Extraction(task_statistics=True, task_table=True, stock_fields=True)
    )
    load_day(
        LogFolders(spark, [Cluster("main", str(log_dir))]),
        warehouse,
        "main",
        DAY,
        options,
    )

    (app,) = warehouse.read(APPLICATIONS).collect()
    assert (app.app_name, app.spark_version) == ("shop", pyspark.__version__)
    assert (app.status, app.total_cores) == ("FAILED", 2) and app.duration_ms > 0

    (execution,) = warehouse.read(SQL_EXECUTIONS).collect()
    assert execution.status == "FAILED" and "DIVIDE_BY_ZERO" in execution.error_message
    failed_job_ids = values(warehouse.read(JOBS).filter("status = 'FAILED'"), "job_id")
    assert execution.job_ids == str(failed_job_ids)
    assert values(plan_operator_usage(spark, warehouse), "operator") == [
        "Project",
        "Range",
    ]

    stages = warehouse.read(STAGES)
    tasks = warehouse.read(TASKS)
    assert sum(values(stages, "output_records")) == 10
    assert max(values(stages, "task_duration_max")) > 0
    for metric in ("shuffle_read_bytes", "shuffle_write_bytes", "output_bytes"):
        assert sum(values(stages, metric)) == sum(values(tasks, metric)) > 0

    stored_configs = dict(values(warehouse.read(CONFIGS), "config_key", "config_value"))
    assert stored_configs["spark.sql.shuffle.partitions"] == "3"
    assert stored_configs["spark.shop.credential"] == REDACTED
