"""Distance from the nearest root in a directed graph that may have cycles and very long chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.operators.joins import skew_aware_join, prefilter_by_keys, union_all
from afterglow.scratch import discard, materialize, materialize_and_count

_JUMPS_PER_PASS = 3
_HOPS_PER_PASS = 4
_FRONTIERS_PER_COMPACTION = 8


def find_nearest_roots(edges: DataFrame) -> DataFrame:
    """Return the nearest ``root`` of each ``node`` and the number of ``hops`` from it.

    Edges point from ``parent`` to ``node``, and roots are nodes without a parent. Ties resolve to
    the smallest root. Both columns are null for nodes that are unreachable from any root.

    A node with one parent is at a fixed distance from its anchor: the closest ancestor with zero or
    multiple parents. Pointer jumping resolves the anchors in a number of passes that is logarithmic
    in the chain length. The shortest-path search then visits only anchors.
    """
    edges = materialize(edges.select("parent", "node").distinct(), "edges")
    nodes = _resolve_anchors(edges)
    parent_anchors = nodes.filter("anchored").select(
        F.col("node").alias("parent"),
        "anchor",
        (F.col("distance") + 1).alias("distance"),
    )
    inbound_edges = skew_aware_join(
        edges, nodes.filter("distance = 0"), ["node"], "left_semi"
    )
    self_loops = nodes.filter("distance = 0").select("node", "anchor", "distance")
    anchor_edges = union_all(
        [
            skew_aware_join(inbound_edges, parent_anchors, ["parent"]).drop("parent"),
            self_loops,
        ]
    )
    anchor_edges = materialize(anchor_edges, "shortcuts")
    roots = nodes.filter("is_root").select(
        "anchor", F.col("distance").alias("hops"), F.col("node").alias("root")
    )
    return skew_aware_join(
        nodes, _find_shortest_paths(roots, anchor_edges), ["anchor"], "left"
    ).select(
        "node", (F.col("hops") + F.col("distance")).cast("int").alias("hops"), "root"
    )


def _resolve_anchors(edges: DataFrame) -> DataFrame:
    """Find each node's ``anchor`` and ``distance``. A cycle with no inbound edge has no anchor."""
    has_single_parent = F.col("parents") == 1
    nodes = (
        union_all([edges, edges.select(F.col("parent").alias("node"))])
        .groupBy("node")
        .agg(F.count("parent").alias("parents"), F.min("parent").alias("parent"))
        .select(
            "node",
            (F.col("parents") == 0).alias("is_root"),
            F.when(has_single_parent, F.col("parent"))
            .otherwise(F.col("node"))
            .alias("anchor"),
            has_single_parent.cast("bigint").alias("distance"),
            (~has_single_parent).alias("anchored"),
        )
    )
    prev_unresolved_count, stale_dfs = None, []
    while True:
        nodes, unresolved_count = materialize_and_count(
            nodes, "anchors", ~F.col("anchored")
        )
        discard(*stale_dfs)
        if unresolved_count in (0, prev_unresolved_count):
            return nodes
        prev_unresolved_count = unresolved_count
        stale_dfs = [nodes]
        pointers = nodes.select(
            "node", F.struct("anchor", "distance", "anchored").alias("onward")
        )
        pointers = pointers.withColumnRenamed("node", "anchor")
        for _ in range(_JUMPS_PER_PASS):
            nodes = skew_aware_join(nodes, pointers, ["anchor"], "left").select(
                "node",
                "is_root",
                "onward.anchor",
                (F.col("distance") + F.col("onward.distance")).alias("distance"),
                "onward.anchored",
            )


def _find_shortest_paths(roots: DataFrame, anchor_edges: DataFrame) -> DataFrame:
    """Propagate ``hops`` and ``root`` from the most recently updated anchors until convergence.

    Each pass advances several hops and keeps only the improved anchors as the next frontier.
    Frontiers are periodically compacted into one, and the originals are discarded.
    """
    frontier, row_count = materialize_and_count(roots, "frontier")
    frontiers = [frontier]
    while row_count:
        reached = frontier
        for _ in range(_HOPS_PER_PASS):
            reached = _select_nearest_root([_expand_frontier(reached, anchor_edges)])
        reached, row_count = materialize_and_count(reached, "reached")
        known_paths = prefilter_by_keys(
            union_all(frontiers), reached, row_count, "anchor"
        )
        shortest_paths = _select_nearest_root(
            [known_paths, reached.withColumn("new", F.lit(True))]
        )
        frontier, row_count = materialize_and_count(
            shortest_paths.filter("new").drop("new"), "frontier"
        )
        discard(reached)
        if len(frontiers) == _FRONTIERS_PER_COMPACTION:
            compacted = materialize(_select_nearest_root(frontiers), "frontiers")
            discard(*frontiers)
            frontiers = [compacted]
        frontiers.append(frontier)
    return _select_nearest_root(frontiers)


def _expand_frontier(reached: DataFrame, anchor_edges: DataFrame) -> DataFrame:
    """Advance the frontier by one edge. Zero-length self-loops retain anchors already reached."""
    return skew_aware_join(anchor_edges, reached, ["anchor"]).select(
        F.col("node").alias("anchor"),
        (F.col("hops") + F.col("distance")).alias("hops"),
        "root",
    )


def _select_nearest_root(candidate_dfs: list[DataFrame]) -> DataFrame:
    candidates = union_all(candidate_dfs)
    nearest = F.min(
        F.struct(*(name for name in candidates.columns if name != "anchor"))
    )
    return (
        candidates.groupBy("anchor")
        .agg(nearest.alias("best"))
        .select("anchor", "best.*")
    )
