"""Sharding with a k-d tree over metadata, producing equally sized shards of similar rows.

The tree is built one level at a time. Each node is split along its widest dimension at the exact
byte-weighted median. All medians for a level are computed in one distributed sort of the metadata,
and only the split points (fewer than the number of shards) are collected to the driver.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from afterglow.functions.columns import ColumnOrName, fill_null, to_column
from afterglow.llm.frames import with_offsets
from afterglow.scratch import materialize, workspace

# Limits the number of split points that are broadcast.
MAX_SHARDS = 1 << 20


def assign_kd_shards(
    rows: DataFrame,
    size: ColumnOrName,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both numbered consecutively from 0.

    The shard count is ``shards`` if given, otherwise total ``size`` divided by ``target_bytes``,
    rounded up. Each shard is within about one row of an equal share. Numeric and datetime
    dimensions are used directly; other types are hashed, which keeps equal values together. A
    node's width in each dimension is normalized by that of the full dataset.

    Null and NaN sort first, and a null size counts as 0. Ties are broken by a hash of the
    ``identity`` columns, so only duplicate rows are guaranteed to share a shard. Some shards are
    empty if there are fewer rows than shards or if rows exceed the shard size. All input rows and
    columns are preserved.
    """
    if not dimensions:
        raise ValueError("name at least one dimension")
    temp_names = [f"column_{index}" for index in range(len(rows.columns))]
    size = fill_null(to_column(size).cast("long"), 0)
    # All rows start at node 0. A literal would be constant-folded, causing a nested loop join.
    root = (size % 1).cast("int")
    keyed_df = rows.select(
        "*",
        F.array(*(_coordinate(rows, dimension) for dimension in dimensions)),
        F.xxhash64(*identity),
        size,
        root,
    ).toDF(*temp_names, "point", "tie", "size", "shard")

    with workspace(rows.sparkSession):
        points_df = materialize(keyed_df.drop(*temp_names), "points")
        if shards is None:
            shards = max(
                ceil((points_df.agg(F.sum("size")).first()[0] or 0) / target_bytes), 1
            )
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")
        levels = _build_kd_tree(points_df, len(dimensions), shards)
        shard_ids, counts = (
            _route_to_leaves(points_df, levels)
            .groupBy("shard")
            .count()
            .toArrow()
            .sort_by("shard")
        )

    offsets = pa.table(
        {"shard": shard_ids, "start": np.cumsum(counts) - np.asarray(counts)}
    )
    ranked_df = with_offsets(
        _route_to_leaves(keyed_df, levels), ["shard", "tie", "size"], F.lit(1), "rank"
    )
    sharded_df = ranked_df.join(
        F.broadcast(rows.sparkSession.createDataFrame(offsets)), "shard"
    )
    input_cols = [
        F.col(temp_name).alias(name)
        for temp_name, name in zip(temp_names, rows.columns, strict=True)
        if name.lower() not in ("shard", "slot")
    ]
    return sharded_df.select(
        *input_cols, "shard", (F.col("rank") - F.col("start")).alias("slot")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write :func:`assign_kd_shards` output to a new folder.

    Each shard is written as one Parquet file, sorted by slot.
    """
    sorted_df = sharded_df.repartition("shard").sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder)


def _coordinate(rows: DataFrame, dimension: str) -> Column:
    value = F.col(dimension)
    data_type = rows.schema[dimension].dataType
    if isinstance(data_type, DatetimeType):
        value = F.unix_micros(value.cast("timestamp"))
    elif not isinstance(data_type, NumericType):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    return fill_null(F.nanvl(value.cast("double"), F.lit(None)), -np.inf)


def _build_kd_tree(
    points_df: DataFrame, n_dimensions: int, shards: int
) -> list[DataFrame]:
    """Return the split points for each level. A node's ID is the first shard ID in its subtree."""
    spark = points_df.sparkSession
    leaf_counts = {0: shards}
    levels = []
    root_widths = None
    while max(leaf_counts.values()) > 1:
        routed_df = _route_to_leaves(points_df, levels)
        splits, byte_offset = [], 0
        for node, size, widths in _compute_node_stats(routed_df, n_dimensions):
            if root_widths is None:
                root_widths = np.where(widths, widths, 1.0)
            if (n_leaves := leaf_counts[node]) > 1:
                split_axis = int(np.argmax(widths / root_widths))
                median = byte_offset + size * (n_leaves // 2) / n_leaves
                splits.append((node, split_axis, node + n_leaves // 2, median))
                byte_offset += size
        if not splits:
            break
        plan = pa.table(
            list(zip(*splits, strict=True)), ["shard", "axis", "right", "median"]
        )
        plan = spark.createDataFrame(
            plan, "shard int, axis int, right int, median double"
        )
        levels.append(
            spark.createDataFrame(_weighted_medians(routed_df, plan).toArrow())
        )
        for node, n_leaves in list(leaf_counts.items()):
            leaf_counts |= {node: n_leaves // 2} | {
                node + n_leaves // 2: n_leaves - n_leaves // 2
            }
    return levels


def _compute_node_stats(
    points_df: DataFrame, n_dimensions: int
) -> list[tuple[int, int, list[float]]]:
    """Return the ID, total bytes and per-dimension widths of each non-empty node, sorted by ID."""

    def compute_width(coordinate: Column) -> Column:
        finite_value = F.when(F.abs(coordinate) < np.inf, coordinate / 2)
        return fill_null(F.max(finite_value) - F.min(finite_value), 0.0)

    widths = F.array(
        *(compute_width(F.col("point")[axis]) for axis in range(n_dimensions))
    )
    return sorted(points_df.groupBy("shard").agg(F.sum("size"), widths).collect())


def _axis_sort_key() -> Column:
    return F.struct(F.get("point", "axis").alias("value"), "tie")


def _weighted_medians(points_df: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the split point (``cut``) for each node in ``plan``.

    The split point is the sort key of the first row whose byte midpoint is past the median.
    """
    keyed_df = points_df.join(F.broadcast(plan), "shard").withColumn(
        "place", _axis_sort_key()
    )
    sort_cols = ["shard", "place.value", "place.tie"]
    return (
        with_offsets(keyed_df.drop("point", "tie"), sort_cols, "size", "bytes_before")
        .filter(F.col("bytes_before") + F.col("size") / 2 > F.col("median"))
        .groupBy("shard", "axis", "right")
        .agg(F.min("place").alias("cut"))
    )


def _route_to_leaves(points_df: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Assign each point to its leaf node, using broadcast joins to avoid a shuffle."""
    for splits_df in levels:
        right_child = F.when(_axis_sort_key() >= F.col("cut"), F.col("right"))
        points_df = (
            points_df.join(F.broadcast(splits_df), "shard", "left")
            .withColumn("shard", F.coalesce(right_child, "shard"))
            .drop("axis", "right", "cut")
        )
    return points_df
