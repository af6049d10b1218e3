"""Longest paths in DAGs whose edges run from smaller to larger node IDs."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.operators.joins import skew_aware_join, union_all
from afterglow.scratch import materialize, materialize_and_count

_NODE_KEY = ("graph", "node")
_BLOCK_KEY = ("graph", "block")
_RELAXED_SCHEMA = (
    "graph string, block bigint, node bigint, parents array<bigint>, weight bigint, "
    "length bigint, depth int"
)


def longest_paths(nodes_df: DataFrame, block_bits: int = 16) -> DataFrame:
    """Compute the maximum total weight and maximum node count of the paths ending at each node.

    ``nodes_df`` has one row per ``graph`` and ``node``, with a non-negative ``weight`` and an array
    of ``parents``. Parents that are missing, or whose ID is not less than the node's, are ignored.
    The result has ``graph``, ``node``, ``weight``, ``length`` (total weight) and ``depth`` (node
    count).

    Node IDs are in topological order, so a single pass solves a block of ``2 ** block_bits``
    consecutive IDs, and a task holds only one block at a time. Most graphs fit in one block and
    need just one shuffle. Larger graphs propagate results along cross-block edges.
    """
    initial_df = nodes_df.select(
        "graph",
        F.shiftright("node", block_bits).alias("block"),
        "node",
        F.filter("parents", lambda parent: parent < F.col("node")).alias("parents"),
        "weight",
        F.col("weight").alias("length"),
        F.lit(1).alias("depth"),
    )
    cross_block_parents = F.filter(
        "parents", lambda parent: F.shiftright(parent, block_bits) != F.col("block")
    )
    paths_df, cross_block_count = materialize_and_count(
        _relax_within_blocks(initial_df), "paths", F.array_size(cross_block_parents) > 0
    )
    if cross_block_count:
        edges_df = paths_df.select(
            *_NODE_KEY, "block", F.explode(cross_block_parents).alias("parent")
        )
        paths_df = _propagate_across_blocks(
            paths_df, materialize(edges_df, "block-edges")
        )
    return paths_df.select(*_NODE_KEY, "weight", "length", "depth")


def _propagate_across_blocks(paths_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Extend paths along cross-block edges, one hop per iteration.

    Each iteration recomputes only blocks with an incoming edge from the previous iteration's
    blocks. Edges always point to later blocks, which guarantees termination. The loop exits early
    once no path improves.
    """
    iteration_dfs = [paths_df]
    best_df = None
    while True:
        frontier_df = iteration_dfs[-1].select(
            "graph", F.col("node").alias("parent"), "length", "depth"
        )
        candidates_df = skew_aware_join(
            edges_df, frontier_df, ["graph", "parent"]
        ).withColumn("fresh", F.lit(True))
        previous_dfs = (
            [] if best_df is None else [best_df.withColumn("fresh", F.lit(False))]
        )
        best_df, improved_count = materialize_and_count(
            _select_best_candidates([*previous_dfs, candidates_df]), "offers", "fresh"
        )
        if not improved_count:
            break
        affected_df = skew_aware_join(
            paths_df, best_df.filter("fresh").select(*_BLOCK_KEY).distinct(), _BLOCK_KEY
        )
        incoming_df = best_df.select(
            *_NODE_KEY, F.struct("length", "depth").alias("offer")
        )
        seeded_df = affected_df.join(incoming_df, list(_NODE_KEY), "left").withColumns(
            {
                "length": F.greatest("length", F.col("offer.length") + F.col("weight")),
                "depth": F.greatest("depth", F.col("offer.depth") + 1),
            }
        )
        iteration_dfs.append(
            materialize(
                _relax_within_blocks(seeded_df.select(*paths_df.columns)), "paths"
            )
        )
    max_exprs = (F.max(name).alias(name) for name in ("weight", "length", "depth"))
    return union_all(iteration_dfs).groupBy(*_NODE_KEY).agg(*max_exprs)


def _select_best_candidates(candidate_dfs: list[DataFrame]) -> DataFrame:
    """Return each node's maximum length and depth, marked ``fresh`` if either one improved."""

    def is_improved(metric: str) -> Column:
        return ~F.max(F.struct(metric, (~F.col("fresh")).alias("known")))["known"]

    return (
        union_all(candidate_dfs)
        .groupBy(*_NODE_KEY, "block")
        .agg(
            F.max("length").alias("length"),
            F.max("depth").alias("depth"),
            (is_improved("length") | is_improved("depth")).alias("fresh"),
        )
    )


def _relax_within_blocks(nodes_df: DataFrame) -> DataFrame:
    """Update path lengths and depths by relaxing each block's edges in topological order."""

    def relax_partition(batches):
        current_block, best_by_node = None, {}
        for batch in batches:
            lengths, depths = [], []
            columns = (column.to_pylist() for column in batch.columns)
            for graph, block, node, parents, weight, length, depth in zip(
                *columns, strict=True
            ):
                if (graph, block) != current_block:
                    current_block, best_by_node = (graph, block), {}
                for parent_length, parent_depth in filter(
                    None, map(best_by_node.get, parents or ())
                ):
                    length = max(length, parent_length + weight)
                    depth = max(depth, parent_depth + 1)
                best_by_node[node] = length, depth
                lengths.append(length)
                depths.append(depth)
            results = [pa.array(lengths, pa.int64()), pa.array(depths, pa.int32())]
            yield pa.record_batch(
                batch.columns[:-2] + results, names=batch.schema.names
            )

    sorted_df = nodes_df.repartition(*_BLOCK_KEY).sortWithinPartitions(*_NODE_KEY)
    return sorted_df.mapInArrow(relax_partition, _RELAXED_SCHEMA)
