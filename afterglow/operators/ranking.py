"""Row numbering and ranking within ordered groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName
from afterglow.functions.numbers import floor_div
from afterglow.scratch import materialize

# Maximum number of rows from one group to sort in a single task.
MAX_WINDOW_ROWS = 200_000


def ascending(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys for ``measure`` descending, then the tie breakers ascending, nulls last."""
    return [F.desc_nulls_last(measure), *ascending(*tie_breakers)]


def sort_balanced(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort by ``order_by``, breaking ties by input partition to avoid skew from duplicate keys."""
    return df.orderBy(*order_by, F.spark_partition_id())


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Below ``windowGroupLimitThreshold``, Spark applies the limit within each task before the
    shuffle. For larger limits, all rows are numbered before filtering.
    """
    if limit < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = _row_number_by_window(df, group_by, order_by, output_col)
    else:
        ranked_df = add_row_numbers(df, group_by, order_by, output_col)
    return ranked_df.filter(F.col(output_col) <= limit)


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    output_col: str = "rank_no",
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Number rows from 1 within each group, using range partitioning if any group is too large."""
    if _max_group_size(df, group_by) > max_window_rows:
        return _row_number_by_range_partition(df, group_by, order_by, output_col)
    return _row_number_by_window(df, group_by, order_by, output_col)


def with_preceding_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    value_col: ColumnOrName,
    lookback_rows: int,
    output_col: str,
    max_window_rows: int = MAX_WINDOW_ROWS,
) -> DataFrame:
    """Add an array of the non-null ``value_col`` values in up to ``lookback_rows`` preceding rows.

    Large groups are split into consecutive blocks. Each block also receives a copy of the
    ``lookback_rows`` rows before it, so window frames are complete at block boundaries.
    """

    def collect_preceding(window: WindowSpec) -> Column:
        return F.collect_list(value_col).over(window.rowsBetween(-lookback_rows, -1))

    if _max_group_size(df, group_by) <= max_window_rows:
        return df.withColumn(
            output_col,
            collect_preceding(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    primary_block = floor_div("_place", max_window_rows)
    last_block = floor_div(F.col("_place") + lookback_rows, max_window_rows)
    return (
        _row_number_by_range_partition(df, group_by, order_by, "_place")
        .withColumn("_block", F.explode(F.sequence(primary_block, last_block)))
        .withColumn(
            output_col,
            collect_preceding(
                Window.partitionBy(*group_by, "_block").orderBy("_place")
            ),
        )
        .filter(F.col("_block") == primary_block)
        .drop("_place", "_block")
    )


def _max_group_size(df: DataFrame, group_by: Sequence[str]) -> int:
    return df.groupBy(*group_by).count().agg(F.max("count")).first()[0] or 0


def _row_number_by_window(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    return df.withColumn(
        output_col,
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )


def _row_number_by_range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Number rows within range partitions, offset by the group's row count in earlier partitions.

    The input partition ID is the last sort key, so even identical rows spread across partitions.
    The sorted data is materialized because range boundaries are sampled and would change on
    recomputation.
    """
    sort_keys = [*group_by, *order_by, "_origin"]
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    sorted_df = materialize(partitioned_df, "sorted").withColumn(
        "_group", F.struct(*group_by)
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_slice")
    )
    offsets = (
        sorted_df.groupBy("_slice", "_group")
        .agg(F.count("*").alias("_rows"), F.max("_id").alias("_last_id"))
        .select(
            "_slice", "_group", (cumulative_count - F.col("_last_id")).alias("_shift")
        )
    )
    row_number = (F.col("_id") + F.col("_shift")).cast("int")
    return sorted_df.join(offsets, ["_slice", "_group"]).select(
        *df.columns, row_number.alias(output_col)
    )
