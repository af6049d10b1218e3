"""Concurrent usage over time, computed from usage intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.operators.cumulative import with_running_total
from afterglow.scratch import materialize

# Running totals are computed in blocks of 2 ** 20 milliseconds, about 17 minutes.
_BLOCK_BITS = 20


def concurrency_over_time(
    intervals_df: DataFrame,
    group_cols: Sequence[str],
    start_col: str,
    end_col: str,
    amount: Column,
) -> DataFrame:
    """Return each group's concurrent usage at every ``instant`` when an interval starts or ends.

    Each interval contributes a positive ``amount`` over ``[start_col, end_col)``. Intervals that
    are empty or have a null bound are ignored. ``level`` is the total in use from that instant on,
    ``change`` is the delta from the previous level, and ``starts`` counts the intervals that start
    then. The level is a running total of the deltas, so no pairwise comparison is needed.
    """
    events = F.stack(F.lit(2), F.col(start_col), amount, F.col(end_col), -amount)
    changes_df = (
        intervals_df.filter(F.col(end_col) > F.col(start_col))
        .select(*group_cols, events.alias("instant", "step"))
        .groupBy(*group_cols, "instant")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("starts")
        )
    )
    changes_df = materialize(changes_df, "changes")
    levels_df = with_running_total(
        changes_df, group_cols, "instant", "change", _BLOCK_BITS
    )
    return levels_df.withColumnRenamed("running_total", "level").drop("grand_total")
