"""Deduplication by key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.functions.columns import fill_null

# Sorting this many rows of a few hundred bytes each uses about 100 MB.
ROWS_PER_SORT = 250_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], by: Sequence[str] = ("create_time",)
) -> DataFrame:
    """Return the latest row for each key: the one with the greatest values in the ``by`` columns.

    Ties are broken by the greatest values in the remaining columns, left to right with nulls
    lowest, so the result does not depend on row order. Using an aggregation deduplicates hot keys
    map-side, before the shuffle. Output columns are ordered ``key``, then ``by``, then the rest.
    """
    other_cols = (name for name in rows.columns if name not in (*key, *by))
    latest_row = F.max(F.struct(*by, *other_cols))
    return rows.groupBy(*key).agg(latest_row.alias("_row")).select(*key, "_row.*")


def deduplicate_on_days(
    rows: DataFrame, key: Sequence[str], days: Sequence[str]
) -> DataFrame:
    """Apply :func:`latest_per_key` to the given ``days`` and pass other rows through unshuffled.

    This prevents days with many duplicates from skewing a downstream step that shuffles by key.
    """
    is_target_day = F.col("dt").isin(list(days))
    return rows.filter(~fill_null(is_target_day, False)).unionByName(
        latest_per_key(rows.filter(is_target_day), key)
    )


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``key`` into partitions that are small enough to sort.

    ``row_count`` is an upper bound on the number of rows. Use this before :func:`latest_per_key`
    when duplicates are rare. Its partial aggregation would otherwise sort the input partitions,
    however large, while removing almost no rows.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(row_count / ROWS_PER_SORT), parallelism), *key)
