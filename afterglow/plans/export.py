"""CSV export of the weekly summary report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow import scratch
from afterglow.functions.columns import count_status
from afterglow.functions.numbers import HOUR_MS, convert_units, rounded_ratio
from afterglow.reports.trends import failure_percent, recent_applications
from afterglow.sources.tables import FULL_SCOPE, Scope, Source
from afterglow.tables import DAY_KEY

# Maps column names to the CSV headers that report consumers expect.
COLUMN_HEADERS = {
    "dt": "日期",
    "cluster_name": "集群",
    "app_count": "应用数",
    "runtime_hours": "总运行时长_小时",
    "avg_executors": "平均Executor数",
    "finished": "成功数",
    "failed": "失败数",
    "failure_pct": "失败率",
}


def daily_report_export(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    run_date: str | None = None,
    days: int = 7,
    folder: str | None = None,
) -> DataFrame:
    """Export the past week's summary per day and cluster as CSV, newest day first, and return it.

    ``folder`` must not exist yet. If omitted, the report is written to the run's scratch directory.
    """
    avg_executors = rounded_ratio(F.sum("executor_count"), F.count("executor_count"))
    summary = (
        recent_applications(spark, source, scope, run_date, days)
        .groupBy(*DAY_KEY)
        .agg(
            F.count_distinct("app_id").alias("app_count"),
            convert_units(F.sum("duration_ms"), HOUR_MS).alias("runtime_hours"),
            avg_executors.alias("avg_executors"),
            count_status("FINISHED").alias("finished"),
            count_status("FAILED").alias("failed"),
            failure_percent().alias("failure_pct"),
        )
    )
    # With one row per day and cluster, the report fits in a single file regardless of input size.
    report = scratch.materialize(summary, "report").coalesce(1)
    report = report.sortWithinPartitions(*DAY_KEY, ascending=[False, True])
    output_path = str(folder) if folder else scratch.new_scratch_path(spark, "export")
    report.withColumnsRenamed(COLUMN_HEADERS).write.csv(
        output_path, header=True, encoding="UTF-8"
    )
    return report
