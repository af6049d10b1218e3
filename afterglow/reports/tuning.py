"""Tuning recommendations: suggested Spark config changes for each application."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from afterglow.defaults import SKEW_THRESHOLD
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import MEGABYTE, exceeds_fraction, parse_size_mb
from afterglow.operators.latest import latest_per_key
from afterglow.reports.configs import config_value_agg
from afterglow.reports.rules import Rule, apply_rules
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, APPLICATIONS, CONFIGS, EXECUTORS, STAGES, Table

# Prefix of every tuning rule ID. Distinguishes recommendations from other findings in the table.
RULE_PREFIX = "tune_"

TARGET_PARTITION_MB = 128
SKEW_THRESHOLD_MB = 64

# Spark defaults: shuffle partition count and the heap fraction for execution and storage.
DEFAULT_PARTITIONS = "200"
USABLE_HEAP_SHARE = 0.6

# Spark configs covered by the rules, keyed by the name of the column that holds their value.
SETTINGS = {
    "adaptive": "spark.sql.adaptive.enabled",
    "skew_threshold": "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    "speculation": "spark.speculation",
    "partitions": "spark.sql.shuffle.partitions",
    "memory": "spark.executor.memory",
    "instances": "spark.executor.instances",
    "exclusion": "spark.excludeOnFailure.enabled",
}


def tuning_advice(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per application and recommendation, using the latest record for each key.

    Each table is aggregated to one row per application before the joins.
    """
    facts_df = latest_per_key(read_table(spark, source, APPLICATIONS, scope), APP_KEY)
    aggregators = {
        STAGES: _aggregate_stage_metrics,
        EXECUTORS: _aggregate_executor_resources,
        CONFIGS: _pivot_configs,
    }
    for table, aggregate in aggregators.items():
        summary_df = aggregate(read_table(spark, source, table, scope))
        facts_df = facts_df.join(summary_df, list(APP_KEY), "left")
    return apply_rules(
        facts_df, [*_skew_rules(), *_partition_rules(), *_executor_rules()]
    )


def _group_latest_by_app(df: DataFrame, table: Table) -> GroupedData:
    return latest_per_key(df, table.key).groupBy(*APP_KEY)


def _aggregate_stage_metrics(stages: DataFrame) -> DataFrame:
    """Aggregate stage metrics per application.

    Skew is classified as data skew if the stage has skewed input or reads from a shuffle.
    """
    metric_cols = (
        "skew_factor",
        "input_skew_factor",
        "shuffle_read_bytes",
        "peak_memory_max",
    )
    stages = stages.select(
        *STAGES.key, "create_time", "num_tasks", "num_failed_tasks", *metric_cols
    )
    may_have_data_skew = (F.col("input_skew_factor") > 2) | (
        F.col("shuffle_read_bytes") > 0
    )
    skew = F.col("skew_factor")
    shuffle_per_task = F.try_divide("shuffle_read_bytes", "num_tasks")
    return _group_latest_by_app(stages, STAGES).agg(
        F.max(F.when(may_have_data_skew, F.struct(skew, "stage_id"))).alias(
            "most_skewed"
        ),
        F.max(F.when(~may_have_data_skew, skew)).alias("straggling"),
        F.ceil(F.max("shuffle_read_bytes") / MEGABYTE).alias("largest_shuffle_mb"),
        F.ceil(F.max(shuffle_per_task) / MEGABYTE).alias("shuffle_mb_per_task"),
        F.ceil(F.max("peak_memory_max") / MEGABYTE).alias("task_peak_mb"),
        F.max("num_tasks").cast("bigint").alias("widest_stage"),
        F.sum("num_tasks").alias("tasks"),
        F.sum("num_failed_tasks").alias("failed_tasks"),
    )


def _aggregate_executor_resources(executors: DataFrame) -> DataFrame:
    return _group_latest_by_app(executors, EXECUTORS).agg(
        F.max("total_cores").alias("executor_cores"),
        F.max("max_memory_mb").alias("executor_mb"),
    )


def _pivot_configs(settings: DataFrame) -> DataFrame:
    tunable_df = settings.filter(F.col("config_key").isin(*SETTINGS.values()))
    agg_exprs = (
        F.trim(config_value_agg(key)).alias(name) for name, key in SETTINGS.items()
    )
    return _group_latest_by_app(tunable_df, CONFIGS).agg(*agg_exprs)


def _is_aqe_enabled() -> Column:
    """Check whether AQE is enabled. A missing or invalid config defaults to true on Spark 3.2+."""
    enabled_by_default = ~F.col("spark_version").rlike(r"^([12]\.|3\.[01]\.)")
    return F.coalesce(
        F.col("adaptive").try_cast("boolean"), enabled_by_default, F.lit(True)
    )


def _skew_rules() -> list[Rule]:
    has_data_skew = F.col("most_skewed.skew_factor") > SKEW_THRESHOLD
    # Only a lower threshold splits more partitions. Spark's default exceeds the recommended value.
    can_lower_threshold = fill_null(
        parse_size_mb("skew_threshold", "b") > SKEW_THRESHOLD_MB, True
    )
    return [
        _build_tuning_rule(
            "tune_adaptive_execution",
            "Uneven data slows a stage, and adaptive execution is off",
            when=has_data_skew & ~_is_aqe_enabled(),
            change=("adaptive", F.lit("true")),
            evidence=["most_skewed"],
        ),
        _build_tuning_rule(
            "tune_skew_threshold",
            "Uneven data slows a stage although adaptive execution is on",
            when=has_data_skew & _is_aqe_enabled() & can_lower_threshold,
            change=("skew_threshold", F.lit(f"{SKEW_THRESHOLD_MB}m")),
            evidence=["most_skewed"],
        ),
        _build_tuning_rule(
            "tune_speculation",
            "Some tasks straggle although they read no more than their peers",
            when=F.col("straggling") > SKEW_THRESHOLD,
            change=("speculation", F.lit("true")),
            evidence=["straggling"],
        ),
    ]


def _partition_rules() -> list[Rule]:
    current = fill_null("partitions", DEFAULT_PARTITIONS).try_cast("bigint")
    shuffle_mb = F.col("largest_shuffle_mb")
    target = F.greatest(
        F.ceil(shuffle_mb / TARGET_PARTITION_MB), "total_cores", F.lit(1)
    )
    return [
        _build_tuning_rule(
            "tune_more_partitions",
            "Shuffle partitions are large enough to spill",
            when=(F.col("shuffle_mb_per_task") > 4 * TARGET_PARTITION_MB)
            & (target > current),
            change=("partitions", target),
            evidence=["shuffle_mb_per_task", "largest_shuffle_mb"],
        ),
        _build_tuning_rule(
            "tune_fewer_partitions",
            "Shuffles are cut into far more partitions than their size needs",
            when=~_is_aqe_enabled() & (shuffle_mb > 0) & (current > 10 * target),
            change=("partitions", 2 * target),
            evidence=["largest_shuffle_mb", "total_cores"],
            saving=True,
        ),
    ]


def _executor_rules() -> list[Rule]:
    cores = F.col("executor_cores")
    max_stage_tasks = F.col("widest_stage")
    heap_mb = F.coalesce(parse_size_mb("memory"), "executor_mb")
    required_mb = F.col("task_peak_mb") / USABLE_HEAP_SHARE * cores
    target_memory = F.concat(
        F.greatest(F.ceil(1.25 * required_mb / 1024), F.lit(2)), F.lit("g")
    )
    is_oversized = (required_mb > 0) & (heap_mb >= 4096) & (4 * required_mb < heap_mb)
    is_underutilized = (max_stage_tasks > 0) & (
        2 * max_stage_tasks < F.col("total_cores")
    )
    target_executors = F.ceil(F.try_divide(max_stage_tasks, cores))
    current_executors = F.least(F.col("instances").try_cast("int"), "executor_count")
    return [
        _build_tuning_rule(
            "tune_more_memory",
            "Concurrent tasks can need more memory than an executor has for them",
            when=(heap_mb > 0) & (required_mb > heap_mb),
            change=("memory", target_memory),
            evidence=["task_peak_mb", "executor_cores", "executor_mb"],
        ),
        _build_tuning_rule(
            "tune_less_memory",
            "Executors have several times the memory that their tasks use",
            when=is_oversized & (F.col("status") == "FINISHED"),
            change=("memory", target_memory),
            evidence=["task_peak_mb", "executor_cores", "executor_mb"],
            saving=True,
        ),
        _build_tuning_rule(
            "tune_fewer_executors",
            "No stage has tasks for even half of the cores",
            when=is_underutilized
            & (target_executors > 0)
            & (target_executors < current_executors),
            change=("instances", target_executors),
            evidence=["widest_stage", "total_cores"],
            saving=True,
        ),
        _build_tuning_rule(
            "tune_failure_exclusion",
            "More than one task in twenty fails and is run again",
            when=(F.col("failed_tasks") >= 5)
            & exceeds_fraction("failed_tasks", "tasks", 0.05),
            change=("exclusion", F.lit("true")),
            evidence=["failed_tasks", "tasks"],
        ),
    ]


def _build_tuning_rule(
    rule_id: str,
    description: str,
    when: Column,
    change: tuple[str, Column],
    evidence: Sequence[str],
    saving: bool = False,
) -> Rule:
    """Build a rule that recommends the (setting, value) pair in ``change`` unless already set.

    Cost-saving rules (``saving``) have INFO severity. Other rules are CRITICAL if the application
    failed and WARNING otherwise.
    """
    setting, value = change
    key = F.lit(SETTINGS[setting])
    current = F.col(setting)
    suggested = value.cast("string")
    severity = F.when(F.col("status") == "FAILED", "CRITICAL").otherwise("WARNING")
    return Rule(
        rule_id=rule_id,
        description=description,
        condition=when & ~F.lower(current).eqNullSafe(suggested),
        severity=F.lit("INFO") if saving else severity,
        evidence=evidence,
        suggestion=F.format_string(
            "Set %s=%s (now %s).", key, suggested, fill_null(current, "unset")
        ),
        extras={
            "config_key": key,
            "current_value": current,
            "suggested_value": suggested,
        },
    )
