from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from afterglow.llm import sharding
from afterglow.llm.queries import SHARD_DIMENSIONS, stored_size
from afterglow.llm.sharding import assign_kd_shards, write_shards
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support.plans import get_physical_plan
from tests.support.tables import values


def group_by_shard(sharded_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_shards_match_target_size_despite_skew_and_ties(spark, tmp_path):
    rng = Random(1)
    rows = [(n, "x" * rng.randint(0, 99), f"site{n % 7}") for n in range(600)]
    rows += [(4 * n + 1000, "a copy", "hot") for n in range(900)]
    total_bytes = sum(len(text) + 1 for _, text, _ in rows)
    sharded_df = assign_kd_shards(
        documents(spark, rows), stored_size(), SHARD_DIMENSIONS, total_bytes // 5 + 1
    )
    shard_sizes = {
        n: sum(len(row.text) + 1 for row in shard)
        for n, shard in group_by_shard(sharded_df).items()
    }
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(5), total_bytes / 5), abs=100
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    (file,) = tmp_path.glob("shards/shard=3/*.parquet")
    slots = pq.read_table(file, columns=["slot"])["slot"].to_pylist()
    assert slots == list(range(len(slots)))


def test_splits_grid_at_weighted_medians(spark):
    cells = [(x, 1000.0 * y, 3 if x < 4 else 1) for x in range(16) for y in range(16)]
    grid_df = spark.createDataFrame(cells, "x int, y double, bytes int")
    sharded_df = assign_kd_shards(
        grid_df, "bytes", ["x", "y"], shards=4, identity=["x", "y"]
    )
    bounding_boxes = [
        (
            min(r.x for r in rows),
            max(r.x for r in rows),
            min(r.y for r in rows),
            max(r.y for r in rows),
        )
        for _, rows in sorted(group_by_shard(sharded_df).items())
    ]
    assert bounding_boxes == [
        (0, 3, 0, 7000),
        (0, 3, 8000, 15000),
        (4, 15, 0, 7000),
        (4, 15, 8000, 15000),
    ]


def test_assigns_shards_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = documents(spark, make_edge_case_rows())
    sharded_df = assign_kd_shards(docs_df, "n_chars", SHARD_DIMENSIONS, shards=4)
    assert group_by_shard(sharded_df).keys() <= set(range(4))
    assert values(sharded_df.drop("shard", "slot")) == values(
        docs_df.drop("shard", "slot")
    )


def test_split_point_lookup_uses_broadcast_hash_join(spark, monkeypatch):
    plans = []
    original_with_offsets = sharding.with_offsets

    def spy_with_offsets(df, *args):
        plans.append(get_physical_plan(df))
        return original_with_offsets(df, *args)

    monkeypatch.setattr(sharding, "with_offsets", spy_with_offsets)
    assign_kd_shards(spark.range(1, 20), "id", ["id"], shards=2, identity=["id"])
    assert plans and all(
        "BroadcastHashJoin" in plan and "NestedLoop" not in plan for plan in plans
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_kd_shards(
            documents(spark, []), "n_chars", SHARD_DIMENSIONS, shards=16
        ).count()
        == 0
    )
