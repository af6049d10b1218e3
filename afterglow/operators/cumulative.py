"""Running totals and exact percentiles that never sort a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterglow.functions.numbers import floor_div
from afterglow.operators.joins import union_all


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    block_bits: int = 16,
) -> DataFrame:
    """Add each group's ``running_total`` and ``grand_total`` of ``value_col``.

    Rows are ordered by ``order_col``, a non-null bigint that must be unique within each group. Its
    values are bucketed into blocks of ``2 ** block_bits`` to bound the rows sorted per window
    partition. Each block is offset by the sum of the preceding blocks, so only a group's block
    totals are processed in a single task.
    """
    bucketed_df = df.withColumn("_block", F.shiftright(order_col, block_bits))
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    # After the union, offset rows have a null order_col, so each sorts first in its block.
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_block")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *group_cols,
            "_block",
            F.sum("_sum").over(preceding_window).alias(value_col),
            F.sum("_sum").over(group_window).alias("grand_total"),
        )
    )
    running_window = Window.partitionBy(*group_cols, "_block").orderBy(
        F.asc_nulls_first(order_col)
    )
    return (
        union_all([bucketed_df, offsets_df])
        .withColumn("running_total", F.sum(value_col).over(running_window))
        .withColumn("grand_total", F.max("grand_total").over(running_window))
        .filter(F.isnotnull(order_col))
        .drop("_block")
    )


def upper_rank(count: Column, percent: int) -> Column:
    """Return the zero-based percentile index ``floor(n * p)``, so the median of 1 to 10 is 6."""
    return F.least(floor_div(count * percent, 100), count - 1)


def lower_rank(count: Column, percent: int) -> Column:
    """Return the zero-based percentile index ``floor((n - 1) * p)``, so the median of 1 to 10 is 5."""
    return floor_div((count - 1) * percent, 100)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    rank_fn: Callable[[Column, int], Column] = upper_rank,
) -> DataFrame:
    """Compute ``value_count``, a column per entry in ``percentiles``, and ``max_value`` by group.

    ``value_col`` must be a non-null bigint column. Percentiles are discrete, with no interpolation.
    Equal values are pre-aggregated into counts before the shuffle.
    """
    return percentiles_from_counts(
        df.groupBy(*group_cols, value_col).count(),
        group_cols,
        value_col,
        percentiles,
        rank_fn,
    )


def percentiles_from_counts(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    rank_fn: Callable[[Column, int], Column] = upper_rank,
) -> DataFrame:
    """Compute :func:`exact_percentiles` from one row per group and value, with its ``count``."""

    def compute_percentile(percent: int) -> Column:
        exceeds_rank = F.col("running_total") > rank_fn(F.col("grand_total"), percent)
        return F.min(F.when(exceeds_rank, F.col(value_col)))

    return (
        with_running_total(counts_df, group_cols, value_col, "count")
        .groupBy(*group_cols)
        .agg(
            F.max("grand_total").alias("value_count"),
            *(
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ),
            F.max(value_col).alias("max_value"),
        )
    )
