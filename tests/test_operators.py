"""Test operators against brute-force results, using small blocks to exercise block boundaries."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from afterglow.operators import joins
from afterglow.operators.cumulative import exact_percentiles, lower_rank, upper_rank
from afterglow.operators.intervals import concurrency_over_time
from afterglow.operators.latest import latest_per_key
from afterglow.operators.longest_paths import longest_paths
from afterglow.operators.nearest_roots import find_nearest_roots
from afterglow.operators.ranking import (
    ascending,
    descending_order,
    add_row_numbers,
    sort_balanced,
    top_n_per_group,
    with_preceding_values,
)
from tests.support.session import settings
from tests.support.tables import assert_same_rows, values


@pytest.fixture
def random():
    return Random(7)


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("rank, offset", [(upper_rank, 0), (lower_rank, 1)])
def test_percentiles_are_exact(spark, random, rank, offset):
    rows = [
        ("hot", random.choice([7, random.randrange(-(10**6), 10**7)]))
        for _ in range(900)
    ]
    rows += [
        (f"of {size}", value) for size in (1, 2, 4, 10, 20) for value in range(size)
    ]
    expected = [
        (
            key,
            n,
            *(sorted(group)[(n - offset) * p // 100] for p in (50, 95)),
            max(group),
        )
        for key, group in group_pairs(rows).items()
        for n in [len(group)]
    ]
    df = spark.createDataFrame(rows, "key string, value bigint")
    result = exact_percentiles(df, ["key"], "value", {"p50": 50, "p95": 95}, rank)
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize(
    "max_window_rows", [5, 1000], ids=["in slices", "in one window"]
)
def test_rows_are_numbered_within_groups(spark, random, max_window_rows):
    keys = ["hot", "hot", "other", None]
    amounts = [None, 3, 3, 3, *range(9)]
    rows = [(random.choice(keys), random.choice(amounts)) for _ in range(400)]
    expected = [
        (key, value, row_number)
        for key, group in group_pairs(rows).items()
        for row_number, value in enumerate(
            sorted(group, key=lambda v: (v is None, -(v or 0))), 1
        )
    ]
    df = spark.createDataFrame(rows, "key string, value int")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = add_row_numbers(
            df, ["key"], descending_order("value"), "number", max_window_rows
        )
    assert_same_rows(result.collect(), expected)


def test_sort_balanced_spreads_ties_across_partitions(spark):
    df = spark.range(8000, numPartitions=8).select(
        F.least("id", F.lit(100)).alias("value")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partitions = sort_balanced(df, descending_order("value")).rdd.glom().collect()
    actual = [row.value for partition in partitions for row in partition]
    assert actual == [100] * 7900 + list(range(99, -1, -1))
    assert max(map(len, partitions)) <= 4000


@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_n_per_group_respects_limit(spark, limit):
    df = spark.range(3000).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], ascending("id"), limit)
    assert values(top_df, "id", "rank_no") == [
        (n, n // 2 + 1) for n in range(2 * limit)
    ]


@pytest.mark.parametrize("max_window_rows", [2, 7, 1000])
def test_preceding_values_cross_block_boundaries(spark, max_window_rows):
    rows = [("hot", value) for value in range(40)] + [("rare", 1), ("rare", 5)]
    expected = [
        (key, value, group[max(index - 3, 0) : index])
        for key, group in group_pairs(rows).items()
        for index, value in enumerate(group)
    ]
    df = spark.createDataFrame(rows[::-1], "key string, value int")
    result = with_preceding_values(
        df, ["key"], ascending("value"), "value", 3, "last", max_window_rows
    )
    assert_same_rows(result.collect(), expected)


def test_latest_per_key_keeps_entire_row(spark):
    rows = [
        ("a", 1, "old", 9),
        ("a", 2, None, 8),
        ("b", 1, None, 9),
        ("b", 1, "tie", None),
    ]
    df = spark.createDataFrame(
        rows, "key string, create_time int, name string, size int"
    )
    assert values(latest_per_key(df, ["key"])) == [
        ("a", 2, None, 8),
        ("b", 1, "tie", None),
    ]


def test_concurrency_over_time_sums_active_intervals(spark, random):
    step = 400_000
    spans = [
        (random.randrange(30) * step, random.randrange(30) * step, n)
        for n in range(1, 60)
    ]
    valid = [span for span in spans if span[1] > span[0]]
    expected = [
        (
            ts,
            sum(n for start, end, n in valid if start <= ts < end),
            sum(s[0] == ts for s in valid),
        )
        for ts in {bound for span in valid for bound in span[:2]}
    ]
    df = spark.createDataFrame(
        [*spans, (0, None, 5)], "start bigint, end bigint, amount int"
    )
    df = df.withColumn("key", F.lit("a"))
    result = concurrency_over_time(df, ["key"], "start", "end", F.col("amount"))
    assert values(result, "instant", "level", "starts") == sorted(expected)


def test_prefilter_applies_only_within_broadcast_key_limit(spark):
    df, keys_df = spark.range(10), spark.range(3)
    assert values(joins.prefilter_by_keys(df, keys_df, 3, "id"), "id") == [0, 1, 2]
    assert (
        joins.prefilter_by_keys(df, keys_df, joins.MAX_BROADCAST_KEYS + 1, "id") is df
    )


@pytest.mark.parametrize("block_bits", [3, 16])
def test_longest_paths(spark, random, block_bits):
    rows = [("chain", node, 1, [node - 1]) for node in range(30)] + [
        ("single", 4, 0, None)
    ]
    for graph in "abcdef":
        for node in sorted(random.sample(range(40), 32)):
            parents = [random.randrange(node + 3) for _ in range(random.randrange(4))]
            rows.append((graph, node, random.choice([0, 1, 500]), parents))
    paths = {}
    for graph, node, weight, parents in rows:
        upstream = [
            paths[graph, parent] for parent in parents or () if (graph, parent) in paths
        ]
        length, depth = (
            max((path[index] for path in upstream), default=0) for index in (1, 2)
        )
        paths[graph, node] = weight, length + weight, depth + 1
    schema = "graph string, node bigint, weight bigint, parents array<bigint>"
    result = longest_paths(spark.createDataFrame(rows, schema), block_bits)
    assert_same_rows(result.collect(), [(*key, *path) for key, path in paths.items()])


def test_find_nearest_roots(spark, random):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [
        ("ring0", "ring1"),
        ("ring1", "ring2"),
        ("ring2", "ring0"),
        ("ring2", "n1"),
    ]
    edges += [
        (f"n{a}", f"n{b}") for a, b in (random.sample(range(60), 2) for _ in range(80))
    ]
    edges += [("chain300", "n2"), ("chain1", "chain2")]
    nodes = {node for edge in edges for node in edge}
    frontier, visited, hops = (
        {root: root for root in nodes - {node for _, node in edges}},
        {},
        0,
    )
    while frontier:
        visited |= {node: (hops, root) for node, root in frontier.items()}
        candidates = group_pairs(
            (b, frontier[a]) for a, b in edges if a in frontier and b not in visited
        )
        frontier, hops = {
            node: min(roots) for node, roots in candidates.items()
        }, hops + 1
    result = find_nearest_roots(
        spark.createDataFrame(edges, "parent string, node string")
    )
    assert_same_rows(
        result.collect(), [(node, *visited.get(node, (None, None))) for node in nodes]
    )
