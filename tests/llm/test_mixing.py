import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from afterglow.llm.mixing import cyclic_weights, plan_mixture, permute_index
from tests.llm.corpora import documents, make_edge_case_rows, words
from tests.support.plans import DISABLE_AUTO_BROADCAST_CONF, get_physical_plan
from tests.support.session import settings
from tests.support.tables import values

WEIGHTS_SCHEMA = "source string, weight double"
OPTIONS = {"block_words": 16, "shard_blocks": 50}


@pytest.fixture(scope="module")
def numbered(spark):
    """Return document rows with unique, source-prefixed words, source weights and the mixture."""
    rng = Random(1)
    doc_counts = {"hot": 150, "mid": 60, "tiny": 4, "unweighted": 10}
    rows = [
        (
            1000 * i + n,
            " ".join(f"{source}-{n}-{w}" for w in range(rng.randint(1, 80))),
            source,
        )
        for i, (source, n_docs) in enumerate(doc_counts.items())
        for n in range(n_docs)
    ]
    weights = spark.createDataFrame(
        [("hot", 1.0), ("mid", 2.0), ("tiny", 5.0)], WEIGHTS_SCHEMA
    )
    return rows, weights, plan_mixture(documents(spark, rows), weights, **OPTIONS)


def test_sources_meet_word_targets_and_blocks_match_usage(numbered):
    rows, _, mixture = numbered
    sizes = Counter(word.split("-")[0] for _, text, _ in rows for word in text.split())
    remaining = sizes.total() - 3 * sizes["tiny"]
    targets = {
        "hot": round(remaining / 3),
        "mid": round(2 * remaining / 3),
        "tiny": 3 * sizes["tiny"],
    }
    blocks = mixture.blocks().collect()
    contents = [
        [word for part in block.parts for word in part.text.split()] for block in blocks
    ]
    word_counts = Counter(word for content in contents for word in content)
    assert Counter(word.split("-")[0] for word in word_counts.elements()) == targets
    assert {n for word, n in word_counts.items() if word.startswith("mid")} == {2, 3}
    assert sum(len(content) != 16 for content in contents) <= 7

    parts = [part for block in blocks for part in block.parts]
    usage = Counter(part.doc_id for part in parts for _ in part.text.split())
    assert values(mixture.usage(), "doc_id", "taken") == [
        (row[0], usage[row[0]]) for row in rows
    ]
    assert Counter(" ".join(values(mixture.texts(), "text")).split()) == word_counts

    shards = defaultdict(dict)
    for block, content in zip(blocks, contents, strict=True):
        shards[block.shard][block.slot] = content[0].split("-")[0]
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) == len(shards[0]) == 50
    hot_slot_counts = [list(shards[shard].values()).count("hot") for shard in range(8)]
    assert len(set(hot_slot_counts)) > 2 and all(
        4 < count < 30 for count in hot_slot_counts
    )


def test_texts_are_shuffled_once(spark, numbered):
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        plan = get_physical_plan(numbered[2].texts(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert (
        sum(
            bool(re.search(r"\b(doc|valueSet)#", columns))
            for columns in exchange_inputs
        )
        == 1
    )


def test_mixture_is_deterministic_regardless_of_partitioning(spark, numbered):
    rows, weights, mixture = numbered
    rerun = plan_mixture(
        documents(spark, rows[::-1]).repartition(7), weights, **OPTIONS
    )
    assert values(rerun.usage()) == values(mixture.usage())


def test_permute_index_is_a_key_dependent_permutation(spark):
    indices = spark.range(1, 40).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1))
    )
    permuted_cols = (
        permute_index(F.col("col"), F.col("id"), F.lit(key)) for key in (1, 2)
    )
    rows = indices.select("*", *permuted_cols).collect()
    for col_index in (2, 3):
        assert sorted((row[0], row[col_index]) for row in rows) == sorted(
            row[:2] for row in rows
        )
    assert sum(row[2] == row[3] for row in rows) < len(rows) / 10


def test_mixture_includes_edge_case_rows_and_null_source(spark):
    docs = documents(spark, make_edge_case_rows())
    weights = cyclic_weights(docs)
    assert values(weights) == [(None, 3), ("", 1), ("odd", 2)]
    mixture = plan_mixture(docs, weights)
    usage = mixture.usage().collect()
    n_words = sum(len(words(text)) for _, text, _ in make_edge_case_rows())
    assert (
        len(usage) == len(make_edge_case_rows())
        and sum(row.taken for row in usage) == n_words
    )
    assert all(row.taken <= 3 * row.size for row in usage)
    assert sorted(row.taken for row in usage if row.doc_id == 9021) == [180, 183]
    texts_df = mixture.texts()
    assert texts_df.columns == docs.columns
    assert sum(len(words(text)) for text in values(texts_df, "text")) == n_words


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert plan_mixture(docs, cyclic_weights(docs)).usage().count() == 0
