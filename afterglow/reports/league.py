"""Shared ranking logic for the daily top-N reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterglow.operators.ranking import descending_order, top_n_per_group
from afterglow.tables import DAY_KEY


def top_n_per_day_and_cluster(
    df: DataFrame, order_col: str, output_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_col`` per day and cluster, with their ``rank_no``.

    Ties are broken by ``output_cols`` in the order given, so the result is deterministic.
    """
    ranked = top_n_per_group(
        df, DAY_KEY, descending_order(order_col, *output_cols), limit
    )
    return ranked.select(*DAY_KEY, "rank_no", *output_cols)
