"""Warehouse data quality checks: duplicates, missing data, invalid values and failed loads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterglow.functions.columns import count_status, fill_null
from afterglow.functions.numbers import rounded_ratio
from afterglow.functions.paths import path_app_id
from afterglow.operators.joins import skew_aware_join, union_all
from afterglow.operators.ranking import top_n_per_group
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import (
    APP_KEY,
    APPLICATIONS,
    DAY_KEY,
    ENTITY_TABLES,
    EXECUTORS,
    FILE_KEY,
    JOBS,
    LEDGER,
    STAGES,
)
from afterglow.warehouse.ledger import pending


def duplicate_app_keys(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return duplicate application keys with their row counts."""
    return (
        read_table(spark, source, APPLICATIONS, scope)
        .groupBy("cluster_name", "app_id", "dt")
        .agg(F.count("*").alias("cnt"))
        .filter("cnt > 1")
    )


def app_completeness(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count application rows with null fields or a negative duration per day and cluster."""
    required_cols = ("app_id", "app_name", "start_time", "end_time")
    apps = read_table(spark, source, APPLICATIONS, scope)
    return apps.groupBy(*DAY_KEY).agg(
        F.count("*").alias("total"),
        *(
            F.count_if(F.isnull(column)).alias(f"null_{column}")
            for column in required_cols
        ),
        F.count_if(F.col("duration_ms") < 0).alias("negative_duration"),
    )


def invalid_app_times(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return applications that end before they start or have a negative duration.

    Each row includes the number of invalid rows for its day and cluster.
    """
    invalid_apps = (
        read_table(spark, source, APPLICATIONS, scope)
        .filter("start_time > end_time OR duration_ms < 0")
        .select(*DAY_KEY, "app_id", "start_time", "end_time", "duration_ms")
    )
    daily_counts = invalid_apps.groupBy(*DAY_KEY).agg(
        F.count("*").alias("day_invalid_count")
    )
    return skew_aware_join(invalid_apps, daily_counts, DAY_KEY)


def orphan_rows(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count rows with no matching application per day, cluster and table.

    Inner joins with the applications table drop these rows.
    """
    child_rows = union_all(
        read_table(spark, source, table, scope).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in ENTITY_TABLES
        if table != APPLICATIONS
    )
    app_keys = (
        read_table(spark, source, APPLICATIONS, scope).select(*APP_KEY).distinct()
    )
    return (
        child_rows.groupBy(*APP_KEY, "table_name")
        .count()
        .join(app_keys, list(APP_KEY), "left_anti")
        .groupBy(*DAY_KEY, "table_name")
        .agg(F.count("*").alias("missing_apps"), F.sum("count").alias("orphan_rows"))
    )


def load_delays(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Summarize application arrival times, late arrivals and reloads per day and cluster.

    An application is late if it arrives more than one day after ``dt``. Arrival is the time its
    first row was written, so a reload does not make it late.
    """
    delay_days = F.datediff(F.col("arrival").cast("date"), "dt")
    return (
        read_table(spark, source, APPLICATIONS, scope)
        .groupBy(*APP_KEY)
        .agg(
            F.min("create_time").alias("arrival"),
            F.max("create_time").alias("last_write"),
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("app_count"),
            F.count_if(delay_days > 1).alias("late_apps"),
            F.count_if(F.col("last_write") > F.col("arrival")).alias("reloaded_apps"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
    )


def sample_app_rows(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 10
) -> DataFrame:
    """Return a deterministic, hash-based sample of application rows per day and cluster."""
    output_cols = ("app_id", "app_name", "app_user", "status", "duration_ms")
    apps = read_table(spark, source, APPLICATIONS, scope)
    sample = top_n_per_group(
        apps, DAY_KEY, [F.xxhash64(*output_cols).asc()], limit, "sample_no"
    )
    return sample.select(*DAY_KEY, "sample_no", *output_cols)


def table_row_counts(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count rows per day in the main tables and the ledger, including zero counts."""
    tables = (APPLICATIONS, JOBS, STAGES, EXECUTORS, LEDGER)
    tagged_dfs = (
        read_table(spark, source, table, scope).select(
            "dt", F.lit(True).alias(table.name)
        )
        for table in tables
    )
    counts = (F.count(table.name).alias(table.name) for table in tables)
    return (
        union_all(tagged_dfs)
        .groupBy("dt")
        .agg(*counts)
        .unpivot("dt", None, "table_name", "cnt")
    )


def parse_status_share(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the daily count and percentage of load attempts by status."""
    daily_attempts = F.sum("cnt").over(Window.partitionBy("dt"))
    return (
        read_table(spark, source, LEDGER, scope)
        .groupBy("dt", "status")
        .agg(F.count("*").alias("cnt"))
        .withColumn("pct", rounded_ratio(100 * F.col("cnt"), daily_attempts))
    )


def volume_change_alerts(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    max_change_pct: int = 30,
) -> DataFrame:
    """Count applications and loaded files per day and cluster, with day-over-day volume alerts.

    Days without rows are included so that a missed load raises an alert. The date range ends at the
    cluster's last loaded day or the requested day, whichever is later.
    """
    apps = read_table(spark, source, APPLICATIONS, scope.with_history())
    app_counts = apps.groupBy(*DAY_KEY).agg(F.count("*").alias("app_count"))
    file_counts = (
        read_table(spark, source, LEDGER, scope)
        .filter("status = 'SUCCESS'")
        .groupBy(*DAY_KEY)
        .agg(F.count_distinct("file_path").alias("file_count"))
    )
    end_date = F.greatest(F.max("dt"), F.lit(scope.dt))
    date_spine = (
        app_counts.groupBy("cluster_name")
        .agg(F.sequence(F.to_date(F.min("dt")), F.to_date(end_date)).alias("days"))
        .select(
            "cluster_name", F.explode(F.col("days").cast("array<string>")).alias("dt")
        )
    )
    cluster_window = Window.partitionBy("cluster_name").orderBy("dt")
    previous_count = F.col("previous_count")
    scaled_change = 100 * (F.col("app_count") - previous_count)
    return scope.apply(
        date_spine.join(app_counts, list(DAY_KEY), "left")
        .join(file_counts, list(DAY_KEY), "left")
        .select("cluster_name", "dt", "app_count", "file_count")
        .fillna(0)
        .withColumn("previous_count", F.lag("app_count").over(cluster_window))
        .withColumn("change_pct", F.try_divide(scaled_change, previous_count))
        .withColumn(
            "alert",
            fill_null(F.abs(scaled_change) > max_change_pct * previous_count, False),
        )
    )


def outstanding_failed_files(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return failed files that never loaded, with their attempt count and latest error."""
    attempt = F.struct(F.col("process_time").alias("last_failed_time"), "error_msg")
    ledger = read_table(spark, source, LEDGER, scope)
    failed_files = (
        ledger.filter("status = 'FAILED'")
        .groupBy(*FILE_KEY)
        .agg(
            F.count_distinct("process_time").alias("attempts"),
            F.max(attempt).alias("latest"),
        )
    )
    return pending(failed_files, ledger).select(*FILE_KEY, "attempts", "latest.*")


def reconcile_ledger(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Find applications marked as loaded in the ledger but not in the table, and vice versa."""
    ledger_apps = (
        read_table(spark, source, LEDGER, scope)
        .filter("status = 'SUCCESS'")
        .select(*DAY_KEY, path_app_id("file_path").alias("app_id"), "status")
    )
    stored_apps = read_table(spark, source, APPLICATIONS, scope).select(*APP_KEY)
    ledger_count = count_status("SUCCESS")
    total_count = F.count("*")
    mismatch_type = F.when(ledger_count == total_count, "missing_application")
    mismatch_type = mismatch_type.when(ledger_count == 0, "missing_ledger")
    return (
        union_all([ledger_apps, stored_apps])
        .groupBy(*APP_KEY)
        .agg(mismatch_type.alias("problem"), total_count.alias("row_count"))
        .filter("problem IS NOT NULL")
    )
