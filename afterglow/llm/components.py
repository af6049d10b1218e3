"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.operators.joins import skew_aware_join
from afterglow.scratch import materialize, materialize_and_count


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges``, relabelling each group with its minimum label.

    ``labels`` has a ``component`` column, and each edge connects the components in ``left`` and
    ``right``. Each iteration merges components into their lowest-labelled neighbour and remaps the
    edges. The number of iterations is logarithmic even for a long chain. If no edge connects
    different components, ``labels`` itself is returned.
    """
    while True:
        cross_edges = edges.filter(F.col("left") != F.col("right")).select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges, edge_count = materialize_and_count(cross_edges, "links")
        if not edge_count:
            return labels
        parents = edges.groupBy(F.col("right").alias("child")).agg(
            F.min("left").alias("parent")
        )
        roots = _find_roots(materialize(parents, "parents"))
        labels = _relabel(labels, "component", roots)
        edges = _relabel(_relabel(edges, "left", roots), "right", roots)


def _find_roots(parents: DataFrame) -> DataFrame:
    """Map each child in a forest to its root using pointer jumping."""
    while True:
        updated = _relabel(
            parents.withColumn("before", F.col("parent")), "parent", parents
        )
        updated, changed_count = materialize_and_count(
            updated, "roots", F.col("parent") != F.col("before")
        )
        parents = updated.select("child", "parent")
        if not changed_count:
            return parents


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    label_mapping = parents.select(
        F.col("child").alias(column), F.col("parent").alias("renamed")
    )
    joined = skew_aware_join(df, label_mapping, [column], "left")
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
