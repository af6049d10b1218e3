"""Daily reports on application status, duration and usage by user."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterglow.functions.columns import count_status, fill_null
from afterglow.functions.dates import millis_to_hour
from afterglow.functions.numbers import HOUR_MS, MINUTE_MS, SECOND_MS, convert_units
from afterglow.operators.joins import skew_aware_join, prefilter_by_keys
from afterglow.operators.ranking import descending_order, add_row_numbers
from afterglow.reports.league import top_n_per_day_and_cluster
from afterglow.scratch import materialize_and_count
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import (
    APP_KEY,
    APPLICATIONS,
    CONFIGS,
    DAY_KEY,
    JOBS,
    SQL_EXECUTIONS,
    Table,
)
from afterglow.warehouse.views import DAILY_APP_STATS, LONG_RUNNING_APPS


def daily_app_stats(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return application counts by status and exact duration percentiles per day and cluster."""
    return DAILY_APP_STATS.over(read_table(spark, source, APPLICATIONS, scope))


def long_running_apps(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return applications that ran for over an hour, sorted by day and duration descending."""
    return LONG_RUNNING_APPS.over(read_table(spark, source, APPLICATIONS, scope))


def day_status_summary(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count distinct applications, total rows and rows by status per day and cluster."""
    apps = read_table(spark, source, APPLICATIONS, scope)
    return apps.groupBy(*DAY_KEY).agg(
        F.count_distinct("app_id").alias("unique_apps"),
        F.count("*").alias("total_apps"),
        count_status("FINISHED").alias("finished"),
        count_status("FAILED").alias("failed"),
        count_status("KILLED").alias("killed"),
    )


def app_status_distribution(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count applications per day, cluster and status, alongside the cluster's daily total."""
    return (
        read_table(spark, source, APPLICATIONS, scope)
        .groupBy(*DAY_KEY, "status")
        .agg(F.count("*").alias("cnt"))
        .withColumn("day_total", F.sum("cnt").over(Window.partitionBy(*DAY_KEY)))
    )


def app_start_hour_histogram(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count applications per day, cluster and UTC start hour."""
    return (
        read_table(spark, source, APPLICATIONS, scope)
        .groupBy(*DAY_KEY, millis_to_hour("start_time").alias("start_hour"))
        .agg(F.count("*").alias("app_count"))
    )


def user_resource_usage(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return application count, average resources and total runtime per day, cluster and user."""
    apps = read_table(spark, source, APPLICATIONS, scope)
    return apps.groupBy(*DAY_KEY, "app_user").agg(
        F.count_distinct("app_id").alias("app_count"),
        F.avg("executor_count").alias("avg_executors"),
        F.avg("total_cores").alias("avg_cores"),
        (F.sum("duration_ms") / HOUR_MS).alias("total_runtime_hours"),
    )


def latest_apps(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 10
) -> DataFrame:
    """Return the most recently started applications per day and cluster."""
    apps = read_table(spark, source, APPLICATIONS, scope)
    with_duration = apps.withColumn(
        "duration_sec", convert_units("duration_ms", SECOND_MS)
    )
    id_cols = ("app_id", "start_time", "app_name", "app_user")
    detail_cols = ("status", "duration_sec", "executor_count", "total_cores")
    return top_n_per_day_and_cluster(
        with_duration, "start_time", (*id_cols, *detail_cols), limit
    )


def longest_apps(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the longest-running applications per day and cluster."""
    apps = read_table(spark, source, APPLICATIONS, scope)
    with_duration = apps.withColumn(
        "duration_min", convert_units("duration_ms", MINUTE_MS)
    )
    output_cols = ("app_id", "app_name", "app_user", "duration_min", "status")
    return top_n_per_day_and_cluster(with_duration, "duration_ms", output_cols, limit)


def failed_apps(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return all failed applications, ranked by duration within each day and cluster."""
    output_cols = (
        "app_id",
        "app_name",
        "app_user",
        "start_time",
        "duration_sec",
        "spark_version",
    )
    failed = (
        read_table(spark, source, APPLICATIONS, scope)
        .filter("status = 'FAILED'")
        .withColumn("duration_sec", convert_units("duration_ms", SECOND_MS))
        .select(*DAY_KEY, "duration_ms", *output_cols)
    )
    ranked = add_row_numbers(
        failed, DAY_KEY, descending_order("duration_ms", *output_cols)
    )
    return ranked.select(
        *DAY_KEY, "rank_no", *output_cols, (F.col("rank_no") <= 100).alias("top_100")
    )


def apps_with_failed_jobs(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the applications with the most failed jobs per day and cluster.

    A failed job is counted once per stored row of its application, as in a plain join. Both tables
    are pre-aggregated and their counts multiplied to avoid join fan-out.
    """
    job_stats = (
        read_table(spark, source, JOBS, scope)
        .groupBy(*APP_KEY)
        .agg(
            F.count_distinct("job_id").alias("job_count"),
            (F.avg("duration_ms") / SECOND_MS).alias("avg_job_duration_sec"),
            count_status("FAILED").alias("failures"),
        )
        .filter("failures > 0")
    )
    apps = (
        read_table(spark, source, APPLICATIONS, scope)
        .groupBy(*APP_KEY, "app_name")
        .count()
    )
    failed_jobs = F.col("count") * F.col("failures")
    joined = skew_aware_join(apps, job_stats, APP_KEY).withColumn(
        "failed_jobs", failed_jobs
    )
    output_cols = (
        "app_id",
        "app_name",
        "job_count",
        "avg_job_duration_sec",
        "failed_jobs",
    )
    return top_n_per_day_and_cluster(joined, "failed_jobs", output_cols, limit)


def app_overview(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the latest applications per day and cluster, with SQL execution and config counts.

    The applications are selected first so that only their executions and configs are shuffled.
    """
    output_cols = (
        "app_id",
        "start_time",
        "app_name",
        "app_user",
        "app_status",
        "app_duration_minutes",
    )
    apps = (
        read_table(spark, source, APPLICATIONS, scope)
        .withColumnRenamed("status", "app_status")
        .withColumn("app_duration_minutes", F.col("duration_ms") / MINUTE_MS)
        .select(*DAY_KEY, *output_cols)
        .distinct()
    )
    latest, app_count = materialize_and_count(
        top_n_per_day_and_cluster(apps, "start_time", output_cols, limit), "latest"
    )

    def with_count(
        df: DataFrame, table: Table, id_col: str, count_col: str
    ) -> DataFrame:
        rows = prefilter_by_keys(
            read_table(spark, source, table, scope), latest, app_count, *APP_KEY
        )
        counts = rows.groupBy(*APP_KEY).agg(F.count_distinct(id_col).alias(count_col))
        return df.join(counts, list(APP_KEY), "left").withColumn(
            count_col, fill_null(count_col, 0)
        )

    overview = with_count(latest, SQL_EXECUTIONS, "execution_id", "sql_count")
    overview = with_count(overview, CONFIGS, "config_key", "config_count")
    return overview.select(*latest.columns, "sql_count", "config_count")
