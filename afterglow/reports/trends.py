"""Daily trends in application volume, failure rate and resource usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import count_status
from afterglow.functions.dates import subtract_days, today
from afterglow.functions.numbers import HOUR_MS, rounded_ratio
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APPLICATIONS, DAY_KEY


def failure_percent() -> Column:
    return rounded_ratio(100 * count_status("FAILED"), F.count("*"))


def recent_applications(
    spark: SparkSession, source: Source, scope: Scope, run_date: str | None, days: int
) -> DataFrame:
    """Read application rows dated on or after ``run_date`` (default: today) minus ``days``."""
    lookback_scope = Scope(since=subtract_days(run_date or today(), days))
    return lookback_scope.apply(read_table(spark, source, APPLICATIONS, scope))


def recent_app_counts(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    run_date: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Count applications per day and cluster over the last ``days`` days."""
    apps = recent_applications(spark, source, scope, run_date, days)
    return apps.groupBy(*DAY_KEY).agg(F.count("*").alias("app_count"))


def failure_rate_trend(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    run_date: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Compute daily application counts and failure rate per cluster over the last ``days`` days."""
    apps = recent_applications(spark, source, scope, run_date, days)
    return apps.groupBy(*DAY_KEY).agg(
        F.count("*").alias("total_apps"),
        count_status("FINISHED").alias("finished"),
        count_status("FAILED").alias("failed"),
        failure_percent().alias("failure_rate"),
    )


def resource_usage_trend(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    run_date: str | None = None,
    days: int = 7,
) -> DataFrame:
    """Summarize daily runtime, executors and cores per cluster over the last ``days`` days."""
    apps = recent_applications(spark, source, scope, run_date, days)
    return apps.groupBy(*DAY_KEY).agg(
        (F.sum("duration_ms") / HOUR_MS).alias("total_runtime_hours"),
        F.avg("executor_count").alias("avg_executors"),
        F.avg("total_cores").alias("avg_cores"),
    )
