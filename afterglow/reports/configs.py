"""Reports on application config usage, exposed secrets and config drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterglow.functions.numbers import floor_div
from afterglow.functions.redaction import REDACTED, STRICT_POLICY, ConfigPolicy
from afterglow.operators.joins import skew_aware_join
from afterglow.operators.latest import deduplicate_on_days
from afterglow.operators.ranking import (
    MAX_WINDOW_ROWS,
    ascending,
    add_row_numbers,
    with_preceding_values,
)
from afterglow.reports.league import top_n_per_day_and_cluster
from afterglow.reports.recurring import RUN_ORDER, SERIES_KEY, read_series_runs
from afterglow.scratch import materialize
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, CONFIGS, DAY_KEY

_WATCHED_KEYS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.partitionOverwriteMode",
)
_MEMORY_KEYS = {
    "executor_memory": "spark.executor.memory",
    "driver_memory": "spark.driver.memory",
}

# Number of consecutive runs of a series compared in one block. Adjacent blocks overlap by one run.
RUNS_PER_BLOCK = 100

_PARTITION_KEY = ("block", "slice")


def config_value_agg(key: str) -> Column:
    """Build an aggregate for the value of config ``key``, taking the max if there are several."""
    return F.max(F.when(F.col("config_key") == key, F.col("config_value")))


def app_config_listing(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    app_id: str | None = None,
) -> DataFrame:
    """List the configs of one or all applications, numbered per application by category and key."""
    output_cols = ("config_category", "config_key", "config_value")
    settings = read_table(spark, source, CONFIGS, scope).select(*APP_KEY, *output_cols)
    if app_id is not None:
        settings = settings.filter(F.col("app_id") == app_id)
    order = [F.asc_nulls_first(name) for name in output_cols]
    numbered = add_row_numbers(settings, APP_KEY, order, "list_no")
    return numbered.select(*DAY_KEY, "app_id", "list_no", *output_cols)


def apps_by_config_key(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    keys: Sequence[str] = _WATCHED_KEYS,
) -> DataFrame:
    """Return the applications that set any of ``keys``, with the configured values."""
    return (
        read_table(spark, source, CONFIGS, scope)
        .filter(F.col("config_key").isin(list(keys)))
        .select(*DAY_KEY, "config_key", "app_id", "config_value")
        .distinct()
    )


def config_key_usage(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 50
) -> DataFrame:
    """Return the top Spark config keys by application count per day and cluster."""
    usage = (
        read_table(spark, source, CONFIGS, scope)
        .filter("config_category = 'spark'")
        .groupBy(*DAY_KEY, "config_key")
        .agg(
            F.count_distinct("app_id").alias("app_count"),
            F.count("*").alias("total_configs"),
        )
    )
    return top_n_per_day_and_cluster(
        usage, "app_count", ("config_key", "app_count", "total_configs"), limit
    )


def memory_settings_by_app(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Pivot each application's executor and driver memory configs into string columns.

    If a config has several values, the lexicographic maximum is used.
    """
    return (
        read_table(spark, source, CONFIGS, scope)
        .filter(
            F.col("config_key").isin(*_MEMORY_KEYS.values())
            & F.isnotnull("config_value")
        )
        .groupBy(*DAY_KEY, "app_id")
        .agg(*(config_value_agg(key).alias(name) for name, key in _MEMORY_KEYS.items()))
    )


def sanitize_stored_configs(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    policy: ConfigPolicy = STRICT_POLICY,
) -> DataFrame:
    """Return the stored configs with a stricter ``policy`` applied, so they are safe to share."""
    return (
        read_table(spark, source, CONFIGS, scope)
        .filter(policy.admits("config_key", "config_category"))
        .withColumn("config_value", policy.stored_value("config_key", "config_value"))
        .select(*CONFIGS.key, *CONFIGS.attributes)
    )


def exposed_secrets(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    policy: ConfigPolicy = STRICT_POLICY,
) -> DataFrame:
    """Return the sensitive configs stored unredacted and the number of values to rotate.

    The secret values are not included in the output.
    """
    return (
        read_table(spark, source, CONFIGS, scope)
        .filter(
            policy.is_secret("config_key") & ~F.col("config_value").isin(REDACTED, "")
        )
        .groupBy("cluster_name", "config_key")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct(F.sha2("config_value", 256)).alias("distinct_values"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )


def config_drift(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return the configs that were added, removed or changed since an application's previous run.

    Uses the latest record for each application and config. Runs with no stored configs are skipped,
    since that indicates missing data rather than removal. Runs are paired using only their keys,
    and config values are then read only for the dates of the pairs in ``scope``.
    """
    settings = read_table(spark, source, CONFIGS, scope.with_history())
    runs = read_series_runs(spark, source, scope).select(
        *APP_KEY, "app_name", "start_time"
    )
    config_counts = settings.groupBy(*APP_KEY).agg(F.count("*").alias("size"))
    runs = materialize(runs.join(config_counts, list(APP_KEY)), "runs")
    pairs = materialize(
        _assign_blocks(scope.apply(_pair_consecutive_runs(runs))), "pairs"
    )
    block_runs = _get_block_runs(pairs)
    # Duplicates of a config shuffle to one task, so deduplicate days with an oversized run first.
    oversized_dt = F.when(F.col("size") * RUNS_PER_BLOCK > MAX_WINDOW_ROWS, F.col("dt"))
    days, skewed_days = block_runs.agg(
        F.collect_set("dt"), F.collect_set(oversized_dt)
    ).first()
    settings = deduplicate_on_days(
        settings.filter(F.col("dt").isin(days)), CONFIGS.key, skewed_days
    )
    return _join_run_pairs(
        _differences(_partition_configs(settings, block_runs)), pairs
    ).select(
        *CONFIGS.key,
        "app_name",
        "previous_app_id",
        "change_type",
        "old_value",
        "new_value",
    )


def _pair_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Add ``run_no`` and the ``previous`` run to each run, dropping the first of each series."""
    order = ascending(*RUN_ORDER)
    current_run = F.struct("dt", "app_id", "size")
    numbered = add_row_numbers(runs, SERIES_KEY, order, "run_no")
    paired = with_preceding_values(
        numbered, SERIES_KEY, order, current_run, 1, "previous"
    )
    return paired.withColumn("previous", F.explode("previous")).drop("start_time")


def _assign_blocks(pairs: DataFrame) -> DataFrame:
    """Add each pair's ``block`` ID and the number of hash buckets (``slices``) the block needs.

    ``follows`` is true if the pair's previous run is the current run of another pair in its block.
    """
    block_key = (*SERIES_KEY, floor_div("run_no", RUNS_PER_BLOCK))
    run_window = Window.partitionBy(*block_key).orderBy("run_no")
    block_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_cols = {
        "block": F.min("block").over(block_window),
        "slices": F.ceil(
            F.sum(F.greatest("size", "previous.size")).over(block_window)
            / MAX_WINDOW_ROWS
        ),
        "follows": F.equal_null(F.lag("run_no").over(run_window), F.col("run_no") - 1),
    }
    # Repartition so that the task that sorted a long series does not also buffer a second sort.
    repartitioned = pairs.repartition(*block_key)
    return repartitioned.withColumn(
        "block", F.monotonically_increasing_id()
    ).withColumns(block_cols)


def _get_block_runs(pairs: DataFrame) -> DataFrame:
    """Return the distinct runs compared in each block."""
    previous = F.col("previous").withField("run_no", F.col("run_no") - 1)
    current = F.struct("dt", "app_id", "size", "run_no")
    runs = F.when(F.col("follows"), F.array(current)).otherwise(
        F.array(previous, current)
    )
    return pairs.select("block", "slices", "cluster_name", F.inline(runs))


def _partition_configs(settings: DataFrame, members: DataFrame) -> DataFrame:
    """Join configs to block runs and repartition by block, splitting large blocks by key hash."""
    return (
        skew_aware_join(settings, members, APP_KEY)
        .withColumn("slice", F.pmod(F.xxhash64("config_key"), F.col("slices")))
        .select(*_PARTITION_KEY, "run_no", "create_time", "config_key", "config_value")
        .repartition(*_PARTITION_KEY)
    )


def _differences(portions: DataFrame) -> DataFrame:
    """Return config changes between consecutive runs in a block, with the affected ``run_no``."""
    run_no = F.col("run_no")
    value = F.col("config_value")
    window = Window.partitionBy(*_PARTITION_KEY, "config_key").orderBy(
        run_no, "create_time", value
    )
    was_set = F.equal_null(F.lag(run_no).over(window), run_no - 1)
    history = (
        portions.withColumn("next_no", F.lead(run_no).over(window))
        # Deduplicate each config within a run; the latest record sorts last.
        .filter(~F.equal_null("next_no", run_no)).withColumns(
            {"was_set": was_set, "former": F.lag(value).over(window)}
        )
    )

    def build_change(
        change_type: str, target_run: Column, old: Column | None, new: Column | None
    ) -> Column:
        fields = {
            "change_type": change_type,
            "run_no": target_run,
            "old_value": old,
            "new_value": new,
        }
        return F.struct(*(F.lit(field).alias(name) for name, field in fields.items()))

    old_value = F.col("former")
    upserted = F.when(~F.col("was_set"), build_change("added", run_no, None, value))
    upserted = upserted.when(
        ~F.equal_null(old_value, value),
        build_change("changed", run_no, old_value, value),
    )
    removed = F.when(
        ~F.equal_null("next_no", run_no + 1),
        build_change("removed", run_no + 1, value, None),
    )
    changes = history.select(
        *_PARTITION_KEY, "config_key", F.inline(F.array(upserted, removed))
    )
    return changes.filter("change_type IS NOT NULL")


def _join_run_pairs(changes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the ``changes`` that match a run pair in their block and add both runs' identifiers.

    Joining on the partition key and looking up the run in a map avoids reshuffling ``changes``.
    """
    pair_ids = F.struct(
        *APP_KEY, "app_name", F.col("previous.app_id").alias("previous_app_id")
    )
    pair_lookup = (
        pairs.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("run_no", pair_ids))).alias(
                "names"
            )
        )
    )
    return (
        changes.join(pair_lookup, list(_PARTITION_KEY))
        .withColumn("names", F.try_element_at("names", "run_no"))
        .filter("names IS NOT NULL")
        .select(*changes.columns, "names.*")
    )
