import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from afterglow.llm import jaccard_join
from afterglow.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
    prefix_signatures,
)
from afterglow.scratch import materialize
from tests.llm.corpora import (
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.plans import DISABLE_AUTO_BROADCAST_CONF, get_physical_plan
from tests.support.session import settings
from tests.support.tables import assert_same_rows, values


def brute_force_clusters(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    sets = []
    for _, text, _ in rows:
        tokens = words(lower(text))
        sets.append(
            {
                tuple(tokens[i : i + width])
                for i in range(max(len(tokens) - width + 1, 1))
                if tokens
            }
        )
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    min_ids = [
        min({rows[n][0] for n in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(sets[n]), min_ids[n], len(clusters[n]))
        for n, row in enumerate(rows)
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for _ in range(n_edits):
        i = rng.randrange(len(tokens) + 1)
        tokens[i : i + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(tokens)


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, width, threshold):
    rng, texts = Random(width), []
    for length, n_variants in [
        (2, 4),
        (12, 8),
        (30, 12),
        (64, 40),
        (130, 60),
        (700, 5),
    ]:
        variants = [generate_text(rng, length)]
        while len(variants) < n_variants:
            original = rng.choice(variants)
            variants.append(
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 40))
            )
        texts += variants
    threshold_case_words = [f"w{n}" for n in range(9 + width)]
    truncated_words = threshold_case_words[round(10 - 10 * threshold) :]
    texts += [" ".join(threshold_case_words).upper(), "\n".join(truncated_words)]
    ids = rng.sample(range(-50, 500), len(texts))
    rows = [
        (doc_id, text, "s") for doc_id, text in zip(ids, texts, strict=True)
    ] + make_edge_case_rows()
    rows.append((None, texts[-1], "s"))
    components_df = jaccard_components(documents(spark, rows), width, threshold)
    assert_same_rows(
        components_df.collect(), brute_force_clusters(rows, width, threshold)
    )


def test_finds_all_similar_pairs_and_links_duplicates_to_first_occurrence(spark):
    spans = {n: range(n, n + 45 + n % 3) for n in range(70)}
    rows = [(n, " ".join(map(str, span)), "s") for n, span in spans.items()]
    rows += [
        (100, rows[5][1], "s"),
        (101, rows[5][1], "s"),
        (102, None, "s"),
        (103, "", "s"),
    ]
    pairs = [(a, b, set(spans[a]), set(spans[b])) for a, b in combinations(spans, 2)]
    expected = [
        (a, b, len(set_a & set_b) / len(set_a | set_b)) for a, b, set_a, set_b in pairs
    ]
    expected = [link for link in expected if link[2] >= 0.8] + [
        (5, 100, 1.0),
        (5, 101, 1.0),
    ]
    actual = jaccard_links(documents(spark, rows), width=1).collect()
    assert_same_rows(
        [(*sorted(link[:2]), link.similarity) for link in actual], expected
    )


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
def test_similar_sets_share_a_signature_regardless_of_shingle_frequencies(threshold):
    rng = Random(threshold)
    similarity = Fraction(threshold)
    for _ in range(1500):
        overlap = rng.choice([1, 3, 8, 15, 16, 31, 60, 130])
        frequencies = rng.choice([[2], [20], [300], [1, 2, 20, 300]])
        common = {
            rng.getrandbits(62): max(2, rng.choice(frequencies)) for _ in range(overlap)
        }
        pair = [dict(common), dict(common)]
        for _ in range(int(overlap / similarity) - overlap):
            rng.choice(pair[: 1 + overlap % 2])[rng.getrandbits(50)] = rng.choice(
                frequencies
            )
        signatures = []
        for shingles in pair:
            shared = sorted(
                (count, digest) for digest, count in shingles.items() if count > 1
            )
            counts, hashes = zip(*shared, strict=True)
            signatures.append(
                set(prefix_signatures(len(shingles), hashes, counts, similarity))
            )
        assert signatures[0] & signatures[1]


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    base = generate_text(Random(1), 150)
    comparisons = Counter()
    verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        comparisons["pairs"] += pairs.count()
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    near_duplicates = [(n, f"{base} tail{n}", "s") for n in range(400)]
    docs = documents(
        spark, near_duplicates + near_duplicates[:1] + make_edge_case_rows()
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [
        None,
        None,
        0,
        *range(9000, 9008),
        9020,
        9021,
        9021,
    ]
    assert comparisons["pairs"] < 400 * 5


def test_prune_index_keeps_one_row_per_set_with_unresolved_buckets(spark):
    index_rows = [(1, [10, 11, 12, 13]), (2, [10, 11]), (3, [13])]
    index = spark.createDataFrame(index_rows, "node long, signatures array<long>")
    entries = index.selectExpr("node", "explode(signatures) AS signature").filter(
        "signature < 13"
    )
    pruned = jaccard_join._prune_index(
        index, entries, entries.filter("node = 2 OR signature = 12")
    )
    assert [(node, sorted(signatures)) for node, signatures in pruned.collect()] == [
        (1, [10, 11])
    ]


def test_drop_near_duplicates_shuffles_texts_once(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, "a copy", "s"), (2, "a copy", "s")])
    )
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        # Expect one exchange for the texts and one for the keys of the retained rows.
        assert get_physical_plan(deduped_df).count("Exchange ") == 2
        assert values(deduped_df, "doc_id") == [1]


def test_deduplicate_sets_shuffles_texts_once_and_returns_one_set_per_candidate(
    spark, monkeypatch
):
    def materialize_spy(df, label):
        if label == "sets":
            shuffle_counts.append(
                get_physical_plan(df).count("Exchange hashpartitioning")
            )
        return materialize(df, label)

    base, other = (
        " ".join(f"{prefix}{n}" for n in range(60)) for prefix in ("base", "lone")
    )
    similar = [
        (1, base),
        (1, base),
        (1, f"{base} a"),
        (None, f"{base} b c"),
        (None, f"{base} b c"),
    ]
    non_candidates = [
        (2, other),
        (2, other),
        (3, other.upper()),
        (4, None),
        (None, None),
        (5, ""),
    ]
    docs = documents(spark, [(*row, "s") for row in similar + non_candidates])
    shuffle_counts = []
    monkeypatch.setattr(jaccard_join, "materialize", materialize_spy)
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        *_, sets_df = jaccard_join._deduplicate_sets(docs, 1, Fraction(9, 10))
    assert sorted(map(len, values(sets_df, "shingles"))) == [60, 61, 62]
    # Expect one exchange for the texts and one for the candidate keys.
    assert shuffle_counts == [2]


def test_signature_index_avoids_partial_collect_list_before_shuffle(spark):
    rows = [(1, 10, [*range(10)]), (2, 11, [*range(11)]), (3, 2, [20, 21])]
    sets_df = spark.createDataFrame(rows, "node long, size long, shingles array<long>")
    index = jaccard_join._build_signature_index(sets_df, Fraction(9, 10))
    assert values(index, "node", "size", "shared") == [(1, 10, 10), (2, 11, 10)]
    assert not re.search(
        r"Exchange.*\n.*partial_collect_list", get_physical_plan(index)
    )


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), threshold=0)
