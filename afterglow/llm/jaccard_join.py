"""Exact Jaccard self-join of shingle sets, using prefix filtering on token combinations.

Two sets can only be similar if their prefixes, ordered by ascending shingle frequency, overlap.
Rare shingles are indexed individually. Frequent ones would produce too many candidates, so prefixes
are extended and frequent shingles are indexed in pairs or triples (Wang et al., "Local Similarity
Search for Unstructured Text", 2016). Candidate pairs are then verified against their full sets.

Shingles are compared by 57-bit hashes together with their lengths, and sets by 128-bit hashes.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from fractions import Fraction
from itertools import chain, combinations, pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.numbers import floor_div
from afterglow.llm.components import merge_components
from afterglow.llm.frames import (
    checkpointed,
    serialize_key,
    join_summary,
    row_key,
    unused_column_name,
)
from afterglow.llm.words import (
    HASH_MULTIPLIER,
    TextBuffer,
    counts_to_bounds,
    find_words,
    hash_words,
    iter_text_chunks,
    lowered,
    splitmix64_finalize,
)
from afterglow.operators.joins import skew_aware_join, prefilter_by_keys, union_all
from afterglow.operators.ranking import top_n_per_group
from afterglow.scratch import materialize, materialize_and_count
from afterglow.session import configured

# Document frequencies above which shingles are indexed in pairs and in triples, respectively.
CLASS_LIMITS = (16, 256)
# Number of pivot sets compared with the rest of their bucket in each pass. The last value repeats.
PIVOTS_PER_PASS = (3, 48, 768)

_HASH_BITS = 57
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]


def jaccard_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    A document's shingle set holds its distinct ``width``-word n-grams, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is greater than or equal to ``threshold``. ``component_id`` is the smallest id in
    the connected component.

    A null or wordless text has an empty set and no links. Long texts are not truncated. Duplicate
    rows each produce an output row. Rows with a null id are linked like any other, and a component
    of only such rows has a null id. Other columns are ignored, and empty input gives empty output.
    """
    return _memberships(docs, width, threshold).select(
        "row.doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


@checkpointed
def jaccard_links(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Return all :func:`jaccard_components` links as ``doc_id``, ``other_id`` and ``similarity``.

    Rows with identical sets are represented by the one with the smallest id. The others link only
    to it, and it links to the representative of every similar set. The output is quadratic in the
    size of a cluster of distinct near-duplicates, so prefer components where they are sufficient.
    """
    similarity = _validate_similarity_params(width, threshold)
    profiles, classes, sets = _deduplicate_sets(docs, width, similarity)
    members = join_summary(profiles.drop("lead"), classes, "set_key", "copies")
    duplicates = members.filter(F.col("row") != F.col("first.row"))
    links = [duplicates.select("row.doc_id", "first.row.doc_id", F.lit(1.0))]
    index = _build_signature_index(sets, similarity)
    links_by_pass = []
    for n_pivots in chain(PIVOTS_PER_PASS, repeat(PIVOTS_PER_PASS[-1])):
        if not (pass_result := _compare_with_pivots(index, n_pivots, sets, similarity)):
            break
        set_links, index = pass_result
        links_by_pass.append(set_links)
    if links_by_pass:
        set_links = union_all(links_by_pass).distinct()
        for side in ("left", "right"):
            ids = classes.select(
                F.col("node").alias(side), F.col("first.row").alias(f"{side}_row")
            )
            set_links = skew_aware_join(set_links, ids, [side])
        links.append(
            set_links.select("left_row.doc_id", "right_row.doc_id", "similarity")
        )
    return union_all(df.toDF("doc_id", "other_id", "similarity") for df in links)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each of the :func:`jaccard_components`.

    All columns are preserved. Ties between different texts with that id are broken by text hash.
    """
    join_key = unused_column_name(docs, "key")
    representatives = _memberships(docs, width, threshold).filter(
        F.col("row") == F.col("leader")
    )
    distinct_docs = docs.withColumn(join_key, serialize_key(row_key())).dropDuplicates(
        [join_key]
    )
    return distinct_docs.join(
        representatives.select(serialize_key("row").alias(join_key)),
        join_key,
        "left_semi",
    ).drop(join_key)


def shingle_set(text: Column, width: int) -> Column:
    """Return the sorted, distinct shingle codes. Longer shingles, usually rarer, sort first."""

    def encode(texts: pa.Array) -> pa.Array:
        sets = [
            codes
            for chunk in iter_text_chunks(texts)
            for codes in _shingles(lowered(chunk), width)
        ]
        return pa.ListArray.from_arrays(
            counts_to_bounds(list(map(len, sets))), np.concatenate(sets)
        )

    return F.arrow_udf(encode, "array<long>")(text)


def _shingles(texts: TextBuffer, width: int) -> Iterator[np.ndarray]:
    words = find_words(texts)
    word_hashes = hash_words(texts, words)
    word_lengths = words.ends - words.starts
    remaining_words = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(word_hashes)
    )
    shingle_hashes = word_hashes
    shingle_lengths = word_lengths
    for offset in range(1, width):
        in_text = remaining_words > offset
        shingle_hashes = (
            shingle_hashes * HASH_MULTIPLIER + np.roll(word_hashes, -offset) * in_text
        )
        shingle_lengths = shingle_lengths + np.roll(word_lengths, -offset) * in_text
    codes = (splitmix64_finalize(shingle_hashes) >> np.uint64(64 - _HASH_BITS)).view(
        np.int64
    )
    codes |= np.maximum(63 - shingle_lengths, 0) << _HASH_BITS
    for start, end in pairwise(words.bounds.tolist()):
        sorted_codes = np.sort(codes[start : max(end - width + 1, min(start + 1, end))])
        yield np.concatenate(
            [sorted_codes[:1], sorted_codes[1:][sorted_codes[1:] != sorted_codes[:-1]]]
        )


def _validate_similarity_params(width: int, threshold: float) -> Fraction:
    similarity = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    return similarity


def _deduplicate_sets(
    docs: DataFrame, width: int, similarity: Fraction
) -> tuple[DataFrame, ...]:
    """Return row profiles, a ``node`` id per distinct set, and the sets that may have links."""
    texts = docs.select(row_key().alias("row"), "text")
    profiles = materialize(_build_set_profiles(texts, width, similarity), "profiles")
    classes = profiles.groupBy("set_key").agg(
        F.min(F.struct(F.isnull("row.doc_id").alias("unnamed"), "row")).alias("first"),
        F.max("n_shingles").alias("size"),
        F.count("*").alias("copies"),
        F.min("row_no").alias("owner"),
    )
    classes = materialize(
        classes.withColumn("node", F.monotonically_increasing_id()), "classes"
    )

    candidates = _apply_prefix_filter(classes, profiles, similarity).select(
        "first.row", "node", "size"
    )
    with _half_sized_partitions(docs.sparkSession):
        candidates, n_candidates = materialize_and_count(candidates, "wanted")
    # Each node has one row key, so deduplicating on the join key shuffles the texts only once.
    candidate_texts = (
        prefilter_by_keys(texts, candidates, n_candidates, "row")
        .withColumn("row", serialize_key("row"))
        .join(candidates.withColumn("row", serialize_key("row")), "row")
        .dropDuplicates(["row"])
    )
    sets = candidate_texts.select(
        "node", "size", shingle_set(F.col("text"), width).alias("shingles")
    )
    return profiles, classes, materialize(sets, "sets")


def _half_sized_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily halve the advisory partition size, for rows that compress well.

    AQE coalesces partitions by size in bytes, but memory use depends on the row count.
    """
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return configured(
        spark, {conf_key: str(ceil(parse_bytes(spark.conf.get(conf_key)) / 2))}
    )


@checkpointed
def _memberships(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each ``row`` with its set size, component size and representative (``leader``)."""
    similarity = _validate_similarity_params(width, threshold)
    profiles, classes, sets = _deduplicate_sets(docs, width, similarity)
    labelled = classes.join(
        _find_connected_components(sets, similarity), "node", "left"
    ).select(
        "set_key", "first", "copies", F.coalesce("component", "node").alias("component")
    )
    components = labelled.groupBy("component").agg(
        F.min("first").row.alias("leader"), F.sum("copies").alias("component_size")
    )
    assignments = materialize(
        skew_aware_join(labelled.drop("first"), components, ["component"]), "leaders"
    )
    members = join_summary(profiles.drop("lead"), assignments, "set_key", "copies")
    return members.select("row", "n_shingles", "leader", "component_size")


def _max_unshared_shingles(size: Column, similarity: Fraction) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return floor_div(
        size * (similarity.denominator - similarity.numerator), similarity.denominator
    )


def _build_set_profiles(
    texts: DataFrame, width: int, similarity: Fraction
) -> DataFrame:
    """Summarize each row's shingle set as a key, a size and a prefix (``lead``).

    The prefix is longer than the set's maximum number of unshared shingles.
    """
    size = F.size("shingles").cast("long")
    hash_inputs = ("shingles", F.when(size == 0, F.col("row")))
    high = F.xxhash64(*hash_inputs)
    low = F.xxhash64(size, *hash_inputs)
    set_key = F.struct(high.alias("high"), low.alias("low"))
    prefix_size = (_max_unshared_shingles(size, similarity) * 1.5).cast("int") + 3
    return texts.withColumn("shingles", shingle_set(F.col("text"), width)).select(
        "row",
        F.monotonically_increasing_id().alias("row_no"),
        size.alias("n_shingles"),
        set_key.alias("set_key"),
        F.slice("shingles", 1, prefix_size).alias("lead"),
    )


def _apply_prefix_filter(
    classes: DataFrame, profiles: DataFrame, similarity: Fraction
) -> DataFrame:
    """Filter out sets that provably have no match, which is most sets in a web crawl.

    If two sets are similar, the prefix that ends first is contained in the other prefix, apart from
    at most ``max_unshared`` shingles. So each set shares at least three shingles of its prefix, and
    about a third of it.

    A shingle is unique to a set's prefix if it has the same minimum row number (``owner``) and row
    count as that set. Unlike set hashes, row numbers still compress well when each prefix is
    shuffled across many partitions.
    """
    unshared_counts = (
        profiles.select("row_no", F.explode("lead").alias("code"))
        .groupBy("code")
        .agg(F.min("row_no").alias("owner"), F.count("*").alias("copies"))
        .groupBy("owner", "copies")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    max_unshared = _max_unshared_shingles(size, similarity)
    other_max_unshared = _max_unshared_shingles(size - max_unshared, similarity)
    prefix_size = F.least((max_unshared * 1.5).cast("int") + 3, size)
    min_overlap = F.least(
        (other_max_unshared * 0.5).cast("int") + 3, size - max_unshared
    )
    class_stats = classes.join(unshared_counts, ["owner", "copies"], "left")
    return class_stats.filter(
        (size > 0) & (prefix_size - F.coalesce("unshared", F.lit(0)) >= min_overlap)
    )


def prefix_signatures(
    size: int, shingles: Sequence[int], counts: Sequence[int], similarity: Fraction
) -> Iterator[int]:
    """Yield a set's prefix signatures. Any similar set shares at least one of them.

    ``shingles`` are those that the set shares with others, rarest first, and ``counts`` gives their
    document frequencies. Shingles in a frequency class are hashed into groups and combined only
    within a group, so the number of signatures is linear in the set size. A group of n shingles
    combined k at a time has no matching signature only if the other set is missing n - k + 1 of
    them. The prefix ends once that would take more missing shingles than the threshold allows.
    Both sets must use the same grouping, so the number of groups is derived from the size of the
    smaller set, rounded down to a power of two.
    """
    min_overlap = ceil(size * similarity)
    max_uncombined = sum(range(len(CLASS_LIMITS) + 1))
    for size_band in range(min_overlap.bit_length() - 1, size.bit_length()):
        band_min_overlap = ceil(2**size_band * similarity)
        n_groups = min(
            2**size_band - band_min_overlap + 1,
            (band_min_overlap - 1) // max_uncombined,
        )
        groups = defaultdict(list)
        mismatch_budget = len(shingles) - min_overlap
        for shingle, count in zip(shingles, counts, strict=True):
            if mismatch_budget < 0:
                break
            frequency_class = bisect_left(CLASS_LIMITS, count) if n_groups else 0
            group = (
                groups[frequency_class, shingle % n_groups] if frequency_class else []
            )
            for other_shingles in combinations(group, frequency_class):
                yield (shingle + sum(other_shingles) + size_band) % 2**63
            mismatch_budget -= len(group) >= frequency_class
            group.append(shingle)


def _build_signature_index(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Build one row per set, with its ``signatures``, size and number of shared shingles.

    Each shared shingle also flips one of the set's parity bits. The Hamming distance between two
    bitmaps is a lower bound on the number of differing shingles (Sandes et al., "Bitmap Filter",
    2020).
    """

    def compute_signatures(
        sizes: pa.Array, codes: pa.Array, counts: pa.Array
    ) -> pa.Array:
        def to_list(array: pa.ListScalar) -> list[int]:
            return array.values.to_numpy().tolist()

        signatures = [
            np.fromiter(
                prefix_signatures(
                    size, to_list(set_codes), to_list(set_counts), similarity
                ),
                np.int64,
            )
            for size, set_codes, set_counts in zip(
                sizes.to_pylist(), codes, counts, strict=True
            )
        ]
        return pa.array(signatures, pa.list_(pa.int64()))

    node_shingles = sets.select("node", F.explode("shingles").alias("code"))
    frequencies = materialize(
        node_shingles.groupBy("code").count().filter(F.col("count") > 1), "frequencies"
    )
    signatures = F.arrow_udf(compute_signatures, "array<long>")(
        "size", "ranked.code", "ranked.count"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("code") % 64).cast("int")
    )
    word_index = F.shiftright("code", 6) % len(_PARITY_COLUMNS)
    parities = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0)).alias(name)
        for i, name in enumerate(_PARITY_COLUMNS)
    )
    count_and_code = F.when(F.isnotnull("code"), F.struct("count", "code"))
    ranked_shingles = F.sort_array(F.collect_list(count_and_code))
    return (
        union_all(
            [node_shingles.join(frequencies, "code"), sets.select("node", "size")]
        )
        # Each set is spread across all tasks, so partial aggregates would be larger than its rows.
        .repartition("node")
        .groupBy("node")
        .agg(F.max("size").alias("size"), ranked_shingles.alias("ranked"), *parities)
        .withColumn("shared", F.size("ranked").cast("long"))
        .filter(
            F.col("size") - F.col("shared")
            <= _max_unshared_shingles(F.col("size"), similarity)
        )
        .select(
            "node", "size", "shared", *_PARITY_COLUMNS, signatures.alias("signatures")
        )
        .withColumns({"component": F.col("node"), "members": F.lit(1).cast("long")})
    )


def _find_connected_components(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Find the ``component`` of each ``node`` without comparing all pairs in a bucket.

    Components are merged after each pass, and pairs within a component are skipped because they
    cannot change the result. A cluster of near-duplicates thus costs a few comparisons per set.
    """
    labels = sets.select("node", F.col("node").alias("component"))
    index = _build_signature_index(sets, similarity)
    for n_pivots in chain(PIVOTS_PER_PASS, repeat(PIVOTS_PER_PASS[-1])):
        if not (pass_result := _compare_with_pivots(index, n_pivots, sets, similarity)):
            break
        links, index = pass_result
        if (merged := merge_components(labels, links)) is not labels:
            labels = materialize(merged, "labels")
            component_sizes = labels.groupBy("component").agg(
                F.count("*").alias("members")
            )
            labels_with_sizes = skew_aware_join(labels, component_sizes, ["component"])
            index = index.drop("component", "members").join(labels_with_sizes, "node")
    return labels


def _compare_with_pivots(
    index: DataFrame, n_pivots: int, sets: DataFrame, similarity: Fraction
) -> tuple[DataFrame, DataFrame] | None:
    """Return the links from each bucket's pivots to other components, and the pruned index.

    Buckets whose sets all belong to one component are skipped. Return None if no buckets remain.
    """
    index, n_remaining = materialize_and_count(index, "index")
    if not n_remaining:
        return None
    entries = index.withColumn("signature", F.explode("signatures")).drop("signatures")
    spans_components = F.min("component") < F.max("component")
    pending_buckets = (
        entries.groupBy("signature")
        .agg(spans_components.alias("mixed"))
        .filter("mixed")
    )
    pending_entries = skew_aware_join(
        entries, pending_buckets, ["signature"], "left_semi"
    )
    entries, n_remaining = materialize_and_count(pending_entries, "buckets")
    if not n_remaining:
        return None
    # Prefer pivots from the smallest components, then those with the fewest unshared shingles.
    pivot_order = [F.col("members"), F.col("size") - F.col("shared"), F.col("node")]
    pivots = materialize(
        top_n_per_group(entries, ["signature"], pivot_order, n_pivots), "pivots"
    )
    links = _verified(
        _generate_candidate_pairs(entries, pivots, similarity), sets, similarity
    )
    return links, _prune_index(index, entries, pivots)


def _prune_index(index: DataFrame, entries: DataFrame, pivots: DataFrame) -> DataFrame:
    """Restrict ``index`` to the signatures in ``entries`` for which a set was not a pivot.

    Signatures are aggregated per set before the shuffle, so a set's sizes, parities and component
    are shuffled once, however many buckets it is in.
    """
    processed = pivots.select("node", F.col("signature").alias("done"))
    signatures = F.array_except(F.collect_list("signature"), F.collect_list("done"))
    pending = (
        union_all([entries.select("node", "signature"), processed])
        .groupBy("node")
        .agg(signatures.alias("signatures"))
        .filter(F.size("signatures") > 0)
    )
    return index.drop("signatures").join(pending, "node").select(index.columns)


def _meets_threshold(overlap: Column, similarity: Fraction) -> Column:
    """Check whether sets ``one`` and ``other`` reach ``similarity`` with the given ``overlap``."""
    total_size = F.col("one.size") + F.col("other.size")
    return (
        overlap * (similarity.numerator + similarity.denominator)
        >= total_size * similarity.numerator
    )


def _generate_candidate_pairs(
    entries: DataFrame, pivots: DataFrame, similarity: Fraction
) -> DataFrame:
    """Return the distinct set-pivot pairs that pass the count and bitmap filters."""
    shared_counts = F.col("one.shared"), F.col("other.shared")
    hamming_distance = sum(
        F.bit_count(F.col(f"one.{p}").bitwiseXOR(F.col(f"other.{p}")))
        for p in _PARITY_COLUMNS
    )
    max_overlap = F.least(
        *shared_counts, F.shiftright(sum(shared_counts) - hamming_distance, 1)
    )
    sides = [
        F.struct(f"{s}.node", f"{s}.component", f"{s}.size") for s in ("one", "other")
    ]
    return (
        entries.alias("one")
        .join(pivots.alias("other"), "signature")
        .filter(F.col("one.component") != F.col("other.component"))
        .filter(_meets_threshold(max_overlap, similarity))
        .select(F.least(*sides).alias("one"), F.greatest(*sides).alias("other"))
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    pairs, n_pairs = materialize_and_count(pairs, "pairs")
    candidate_nodes = pairs.select(
        F.explode(F.array("one.node", "other.node")).alias("node")
    )
    sets = prefilter_by_keys(sets.drop("size"), candidate_nodes, 2 * n_pairs, "node")
    for side in ("one", "other"):
        side_sets = sets.withColumnRenamed("shingles", f"{side}_shingles")
        pairs = skew_aware_join(
            pairs.withColumn("node", F.col(side).node), side_sets, ["node"]
        )
    overlap = F.size(F.array_intersect("one_shingles", "other_shingles")).cast("long")
    return pairs.filter(_meets_threshold(overlap, similarity)).select(
        F.col("one.component").alias("left"),
        F.col("other.component").alias("right"),
        (overlap / (F.col("one.size") + F.col("other.size") - overlap)).alias(
            "similarity"
        ),
    )
