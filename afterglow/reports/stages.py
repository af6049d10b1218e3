"""Reports on stage skew and shuffle volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.defaults import SEVERE_SKEW_THRESHOLD, SKEW_THRESHOLD
from afterglow.functions.columns import alias_columns, fill_null
from afterglow.functions.numbers import GIGABYTE, SECOND_MS, convert_units
from afterglow.operators.joins import skew_aware_join
from afterglow.operators.ranking import ascending, top_n_per_group
from afterglow.reports.league import top_n_per_day_and_cluster
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, APPLICATIONS, CONFIGS, STAGES
from afterglow.warehouse.views import SKEWED_STAGES


def skewed_stages(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return stages whose slowest task took over 5x the median, newest and most skewed first."""
    return SKEWED_STAGES.over(read_table(spark, source, STAGES, scope))


def top_skewed_stages(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 50
) -> DataFrame:
    """Return the most skewed stages per day and cluster, once per matching application row.

    Only the first ``limit`` stages per day and the first ``limit`` rows per application can appear
    in the first ``limit`` joined rows, so both sides are limited before the join.
    """
    apps = read_table(spark, source, APPLICATIONS, scope).select(*APP_KEY, "app_name")
    app_names = top_n_per_group(apps, APP_KEY, ascending("app_name"), limit, "copy_no")
    skewed = (
        read_table(spark, source, STAGES, scope)
        .filter(F.col("skew_factor") > SKEW_THRESHOLD)
        .withColumn("stage_duration_sec", convert_units("duration_ms", SECOND_MS))
    )
    task_duration_cols = ("task_duration_p50", "task_duration_p95", "task_duration_max")
    detail_cols = (
        "stage_name",
        "skew_factor",
        *task_duration_cols,
        "stage_duration_sec",
    )
    matched_stages = skew_aware_join(skewed, app_names, APP_KEY, "left_semi")
    top_stages = top_n_per_day_and_cluster(
        matched_stages, "skew_factor", ("app_id", "stage_id", *detail_cols), limit
    )
    joined = top_stages.drop("rank_no").join(app_names, list(APP_KEY))
    return top_n_per_day_and_cluster(
        joined, "skew_factor", ("app_id", "stage_id", "app_name", *detail_cols), limit
    )


def top_shuffle_stages(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the stages with the highest shuffle volume per day and cluster, in gigabytes."""
    shuffle_metrics = {
        "shuffle_read_gb": convert_units("shuffle_read_bytes", GIGABYTE),
        "shuffle_write_gb": convert_units("shuffle_write_bytes", GIGABYTE),
        "total_shuffle_gb": convert_units("total", GIGABYTE),
    }
    shuffle_stages = (
        read_table(spark, source, STAGES, scope)
        .filter("shuffle_read_bytes > 0 OR shuffle_write_bytes > 0")
        .withColumn("total", F.col("shuffle_read_bytes") + F.col("shuffle_write_bytes"))
        .withColumns(shuffle_metrics)
    )
    return top_n_per_day_and_cluster(
        shuffle_stages,
        "total",
        ("app_id", "stage_id", "stage_name", *shuffle_metrics),
        limit,
    )


def app_stage_skew_rollup(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return stage and task totals of the most severely skewed applications per day and cluster."""
    aggregations = {
        "stage_count": F.count_distinct("stage_id"),
        "total_tasks": F.sum("num_tasks"),
        "total_failed_tasks": F.sum("num_failed_tasks"),
        "avg_skew_factor": F.avg("skew_factor"),
        "max_skew_factor": F.max("skew_factor"),
    }
    app_stats = (
        read_table(spark, source, STAGES, scope)
        .groupBy(*APP_KEY)
        .agg(*alias_columns(aggregations))
    )
    severely_skewed = app_stats.filter(F.col("max_skew_factor") > SEVERE_SKEW_THRESHOLD)
    return top_n_per_day_and_cluster(
        severely_skewed, "max_skew_factor", ("app_id", *aggregations), limit
    )


def skew_by_adaptive_setting(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the share of skewed stages per cluster and adaptive query execution (AQE) setting.

    Only stages with a measured skew factor are counted.
    """
    aqe_settings = (
        read_table(spark, source, CONFIGS, scope)
        .filter("config_key = 'spark.sql.adaptive.enabled'")
        .groupBy(*APP_KEY)
        .agg(F.max(F.lower("config_value")).alias("adaptive"))
    )
    app_stats = (
        read_table(spark, source, STAGES, scope)
        .filter("skew_factor > 0")
        .groupBy(*STAGES.key)
        .agg(F.max("skew_factor").alias("skew"))
        .groupBy(*APP_KEY)
        .agg(
            F.count("*").alias("stages"),
            F.count_if(F.col("skew") > SKEW_THRESHOLD).alias("skewed"),
            F.sum("skew").alias("skew_sum"),
        )
    )
    return (
        app_stats.join(aqe_settings, list(APP_KEY), "left")
        .groupBy("cluster_name", fill_null("adaptive", "unset").alias("setting"))
        .agg(
            F.count("*").alias("app_count"),
            F.sum("stages").alias("stage_count"),
            F.sum("skewed").alias("skewed_count"),
            (F.sum("skewed") / F.sum("stages")).alias("skewed_share"),
            (F.sum("skew_sum") / F.sum("stages")).alias("avg_skew"),
        )
    )
