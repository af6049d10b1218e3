"""Select documents that resemble a trusted target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k gives a weighted sample without replacement (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023).
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from math import ceil, sqrt
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.llm.frames import hash_uniform, with_offsets
from afterglow.llm.words import (
    HASH_MULTIPLIER,
    TextBuffer,
    find_words,
    hash_words,
    iter_text_chunks,
    bounds_to_group_ids,
    splitmix64_finalize,
)
from afterglow.operators.joins import MAX_BROADCAST_KEYS, skew_aware_join
from afterglow.scratch import materialize, materialize_and_count, workspace

NUM_BUCKETS = 1 << 18
# Fraction of buckets reserved for bigrams, so that collisions with them do not mask rare unigrams.
BIGRAM_SHARE = 1 / 8
# A bucket is significant only if two models' counts differ by more than this many standard errors.
MIN_EVIDENCE = 5
# Log weights are normalized to this many n-grams per text so that length does not dominate.
EXAMPLE_NGRAMS = 1024
MAX_LABELS = 500_000
# Maximum false negative rate across all steps, given enough labels to estimate it.
MAX_LOSS = 0.002


class ResamplingStep(NamedTuple):
    """A draw that keeps ``share`` of the documents, favouring those that resemble ``target``."""

    target: DataFrame
    share: float


class _Ngrams(NamedTuple):
    """Bucket and text indices, ordered as first unigram hashes, second unigram hashes, bigrams."""

    buckets: np.ndarray
    owners: np.ndarray
    n_words: int
    n_texts: int


def importance_resample(
    docs: DataFrame,
    steps: Sequence[ResamplingStep],
    n_buckets: int = NUM_BUCKETS,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weights``, one per step, and a ``kept`` flag for rows that pass all ``steps``.

    The first step compares its target with all of ``docs``. Each later step samples from the
    remaining rows and compares its target with the previous one. This lets it detect a weak signal,
    such as a few slurs, that a stronger one would mask. The sample size is rounded up. The noise is
    a hash of ``seed``, id and text, so results are deterministic across reruns and retries.

    A null or wordless text has a log weight of minus infinity and is never kept. Long texts are not
    truncated. Duplicate rows get the same key, and all ties at the threshold are kept. Ids may be
    null. An empty target gives equal weights. All input rows and columns are preserved.
    """
    if not steps or not all(0 <= step.share <= 1 for step in steps):
        raise ValueError("there must be a draw, and shares must be between 0 and 1")
    if n_buckets < 2:
        raise ValueError("words and word pairs need a bucket each")
    models = [
        count_ngrams(corpus, n_buckets)
        for corpus in (docs, *(step.target for step in steps))
    ]
    weighted_docs = docs.withColumn("log_weights", _log_weights(docs, models))
    keys = _gumbel_keys(len(steps), seed, "doc_id", "text")
    return _with_kept_flag(
        weighted_docs, keys, _find_top_k_thresholds(weighted_docs.select(*keys), steps)
    )


def resample_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    criteria: Sequence[Column],
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Resample distinct texts as in :func:`importance_resample`, with one step per criterion.

    A step's target is the labelled texts that meet its criterion and all earlier ones. Its k is the
    number of texts whose key reaches a threshold, so it can reject any fraction of them and top-k
    selection needs no sort. The threshold is the one that best separates the labelled texts within
    ``MAX_LOSS``, using leave-one-out weights. If no labelled text fails a criterion, that step
    keeps every text that contains words.

    Duplicate texts count once in every model and threshold. Keys depend only on the text, so
    duplicates get the same result without a join.

    ``labels`` must have a ``doc_id`` column. Of the texts whose labels determine every criterion,
    at most ``max_labels`` are sampled and broadcast. A text with several labels meets a criterion
    only if all of them do.
    """
    if not criteria:
        raise ValueError("there must be a criterion")
    n_steps = len(criteria)
    keys = _gumbel_keys(n_steps, 0, "text")
    with workspace(docs.sparkSession):
        texts = _grade_texts(docs, labels, criteria, max_labels)
        models = _count_by_grade(
            texts, F.coalesce("grade", F.lit(0)), n_steps + 1, NUM_BUCKETS
        )
        held_out = texts.filter("grade IS NOT NULL").withColumn(
            "log_weights", _leave_one_out_log_weights(texts, models)
        )
        grades, *keys_by_step = map(
            np.asarray, held_out.select("grade", *keys).toArrow().columns
        )
    thresholds = [
        _find_best_threshold(
            step_keys[grades == n_steps], step_keys[grades == i], MAX_LOSS / n_steps
        )
        for i, step_keys in enumerate(keys_by_step)
    ]
    return _with_kept_flag(
        docs.withColumn("log_weights", _log_weights(docs, models)), keys, thresholds
    )


def count_ngrams(docs: DataFrame, n_buckets: int) -> np.ndarray:
    """Count unigrams and bigrams per hash bucket across all texts."""
    return _count_by_grade(docs, F.lit(0), 1, n_buckets)[0]


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of target probability to raw probability for each bucket."""
    fraction = target_counts.sum() / max(raw_counts.sum(), 1)
    return _smoothed_log_ratios(
        target_counts, raw_counts, fraction, (target_counts <= raw_counts).all()
    )


def _smoothed_log_ratios(
    target_counts: np.ndarray,
    raw_counts: np.ndarray,
    fraction: np.ndarray | float,
    is_part: bool,
) -> np.ndarray:
    expected = raw_counts * fraction
    # A target that is a subset of the raw corpus has the variance of a sample without replacement.
    std_error = np.sqrt(expected * (1 - fraction if is_part else 1 + fraction))
    is_significant = np.abs(target_counts - expected) > MIN_EVIDENCE * std_error
    return np.log((target_counts + 1) / (expected + 1)) * is_significant


def _grade_texts(
    docs: DataFrame, labels: DataFrame, criteria: Sequence[Column], max_labels: int
) -> DataFrame:
    """Return each distinct ``text`` and, if labelled, its ``grade``.

    The grade is the number of consecutive criteria met, starting from the first. Only duplicated
    texts are shuffled, unless there are too many to broadcast their hashes.
    """
    conditions = {
        f"met_{i}": condition for i, condition in enumerate(accumulate(criteria, and_))
    }
    label_flags = labels.groupBy("doc_id").agg(
        *(F.bool_and(conditions[name]).alias(name) for name in conditions)
    )
    graded_ids = label_flags.select(
        "doc_id", sum(F.col(name).cast("int") for name in conditions).alias("grade")
    )
    hashed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    text_stats = materialize(
        skew_aware_join(hashed_docs.drop("text"), graded_ids, ["doc_id"], "left")
        .groupBy("hash")
        .agg(F.min("grade").alias("grade"), (F.count("*") > 1).alias("copied"))
        .filter("copied OR grade IS NOT NULL"),
        "texts",
    )
    sample = (
        text_stats.select("hash", "grade").dropna().orderBy("hash").limit(max_labels)
    )
    texts = hashed_docs.drop("doc_id").join(
        F.broadcast(materialize(sample, "labels")), "hash", "left"
    )
    duplicate_hashes, n_duplicate_hashes = materialize_and_count(
        text_stats.filter("copied").select("hash"), "copied"
    )
    if n_duplicate_hashes > MAX_BROADCAST_KEYS:
        return texts.distinct().drop("hash")
    unique_texts, duplicate_texts = (
        texts.join(F.broadcast(duplicate_hashes), "hash", how)
        for how in ("anti", "semi")
    )
    return unique_texts.unionByName(duplicate_texts.distinct()).drop("hash")


def _count_by_grade(
    docs: DataFrame, grade: Column, n_grades: int, n_buckets: int
) -> np.ndarray:
    """For each grade starting at 0, count the n-grams of texts with at least that ``grade``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_grades * n_buckets, np.int64)
        for batch in batches:
            for chunk, grades in _iter_graded_chunks(*batch.columns):
                ngrams = _hash_ngrams(chunk, n_buckets)
                np.add.at(counts, grades[ngrams.owners] * n_buckets + ngrams.buckets, 1)
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "count": counts[bucket_ids]})

    partial_counts = docs.select("text", grade.alias("grade")).mapInArrow(
        count_partition, "bucket long, count long"
    )
    bucket_ids, totals = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    counts = np.bincount(
        np.asarray(bucket_ids), np.asarray(totals), n_grades * n_buckets
    )
    return counts.reshape(n_grades, n_buckets)[::-1].cumsum(axis=0)[::-1]


def _iter_graded_chunks(
    texts: pa.Array, grades: pa.Array
) -> Iterator[tuple[TextBuffer, np.ndarray]]:
    remaining_grades = grades.to_numpy().astype(np.int64)
    for chunk in iter_text_chunks(texts):
        chunk_grades, remaining_grades = np.split(
            remaining_grades, [len(chunk.bounds) - 1]
        )
        yield chunk, chunk_grades


def _hash_ngrams(texts: TextBuffer, n_buckets: int) -> _Ngrams:
    """Hash each unigram to two buckets and each bigram to one, preserving case and punctuation.

    All bigrams that repeat a word share a bucket, since keyword stuffing looks alike for any word.
    """
    words = find_words(texts)
    hashes = hash_words(texts, words)
    text_ids = bounds_to_group_ids(words.bounds)
    in_same_text = text_ids[1:] == text_ids[:-1]
    bigram_hashes = (
        splitmix64_finalize(hashes[:-1] * HASH_MULTIPLIER + hashes[1:])
        * (hashes[:-1] != hashes[1:])
    )[in_same_text]
    n_bigram_buckets = ceil(n_buckets * BIGRAM_SHARE)
    unigram_buckets = n_bigram_buckets + np.concatenate(
        [hashes, splitmix64_finalize(hashes)]
    ) % (n_buckets - n_bigram_buckets)
    return _Ngrams(
        np.concatenate([unigram_buckets, bigram_hashes % n_bigram_buckets]).view(
            np.int64
        ),
        np.concatenate([text_ids, text_ids, text_ids[1:][in_same_text]]),
        len(hashes),
        len(texts.bounds) - 1,
    )


def _log_weights(docs: DataFrame, models: Sequence[np.ndarray]) -> Column:
    log_ratios = np.stack(
        [compute_log_ratios(target, raw) for raw, target in pairwise(models)]
    )
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    n_buckets = log_ratios.shape[1]

    def compute_weights(texts: pa.Array) -> pa.Array:
        weights = []
        for chunk in iter_text_chunks(texts):
            ngrams = _hash_ngrams(chunk, n_buckets)
            weights.append(
                _compute_text_weights(
                    ngrams, [row[ngrams.buckets] for row in broadcast_ratios.value]
                )
            )
        return pa.concat_arrays(weights)

    return F.arrow_udf(compute_weights, "array<double>").asNondeterministic()("text")


def _leave_one_out_log_weights(docs: DataFrame, models: np.ndarray) -> Column:
    """Compute each labelled text's log weights with its own label held out.

    Its n-grams are subtracted from the target counts, where they would inflate its weights, but
    remain in the raw counts.
    """
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    model_sizes = models.sum(axis=1, keepdims=True)
    n_buckets = models.shape[1]
    min_grades = np.arange(len(models))[:, None]

    def compute_weights(texts: pa.Array, batch_grades: pa.Array) -> pa.Array:
        weights = []
        for chunk, grades in _iter_graded_chunks(texts, batch_grades):
            ngrams = _hash_ngrams(chunk, n_buckets)
            text_ids = ngrams.owners
            text_bucket_ids = np.unique_inverse(
                text_ids * n_buckets + ngrams.buckets
            ).inverse_indices
            own_counts = np.bincount(text_bucket_ids)[text_bucket_ids]
            in_target = (min_grades > 0) & (grades >= min_grades)
            adjusted_counts = broadcast_models.value.take(
                ngrams.buckets, 1
            ) - own_counts * in_target.take(text_ids, 1)
            totals = (
                model_sizes - np.bincount(text_ids, minlength=len(grades)) * in_target
            )
            fractions = (totals[1:] / totals[:-1].clip(1)).take(text_ids, 1)
            log_ratios = _smoothed_log_ratios(
                adjusted_counts[1:], adjusted_counts[:-1], fractions, is_part=True
            )
            weights.append(_compute_text_weights(ngrams, log_ratios))
        return pa.concat_arrays(weights)

    return F.arrow_udf(compute_weights, "array<double>").asNondeterministic()(
        "text", "grade"
    )


def _compute_text_weights(
    ngrams: _Ngrams, log_ratios: Sequence[np.ndarray]
) -> pa.Array:
    """Compute per-text log weights from each step's ``log_ratios`` at the buckets of ``ngrams``.

    Of a unigram's two log ratios, the one closer to zero is used, so a harmless word is not
    penalized for a hash collision with a slur.
    """
    text_ids = ngrams.owners[ngrams.n_words :]
    sums = []
    for step_ratios in log_ratios:
        first, second, bigram_ratios = np.split(
            step_ratios, [ngrams.n_words, 2 * ngrams.n_words]
        )
        unigram_ratios = np.where(np.abs(first) < np.abs(second), first, second)
        sums.append(
            np.bincount(
                text_ids,
                np.concatenate([unigram_ratios, bigram_ratios]),
                ngrams.n_texts,
            )
        )
    counts = np.bincount(text_ids, minlength=ngrams.n_texts)
    weights = np.where(
        counts, np.array(sums) * EXAMPLE_NGRAMS / counts.clip(1), -np.inf
    )
    return pa.ListArray.from_arrays(
        np.arange(len(counts) + 1) * len(sums), weights.T.ravel()
    )


def _gumbel_keys(n_steps: int, seed: int, *identity: str) -> list[Column]:
    """Return each step's log weight plus Gumbel noise derived from the ``identity`` columns."""
    return [
        F.col("log_weights")[i]
        - F.log(-F.log(hash_uniform(F.lit(seed), F.lit(i), *identity)))
        for i in range(n_steps)
    ]


def _with_kept_flag(
    weighted_docs: DataFrame, keys: Sequence[Column], thresholds: Sequence[float]
) -> DataFrame:
    is_kept = keys[0] > -np.inf
    for key, threshold in zip(keys, thresholds, strict=True):
        is_kept &= key >= threshold
    return weighted_docs.withColumn("kept", is_kept)


def _find_best_threshold(
    positives: np.ndarray, negatives: np.ndarray, max_loss: float
) -> float:
    """Find the threshold with the fewest errors below the ``max_loss`` quantile of ``positives``.

    Ties go to the lowest threshold. It is the midpoint between two keys, or minus infinity. With
    too few positives to estimate the quantile, all of them are kept.
    """
    positives, negatives = (
        np.sort(keys[np.isfinite(keys)]) for keys in (positives, negatives)
    )
    keys = np.union1d(positives, negatives)
    thresholds = np.concatenate([[-np.inf], (keys[:-1] + keys[1:]) / 2])
    false_negatives = np.searchsorted(positives, thresholds)
    false_positives = len(negatives) - np.searchsorted(negatives, thresholds)
    # Lower the quantile's rank by one standard error, or the bound would hold only on average.
    rank = max_loss * len(positives)
    allowed = false_negatives < max(int(rank - sqrt(rank)), 1)
    return float(
        thresholds[allowed][np.argmin((false_negatives + false_positives)[allowed])]
    )


def _find_top_k_thresholds(
    keys: DataFrame, steps: Sequence[ResamplingStep]
) -> list[float]:
    """Find each step's exact k-th largest key, sorting only keys and collecting only thresholds."""
    thresholds = []
    key_names = [f"key_{i}" for i in range(len(steps))]
    with workspace(keys.sparkSession):
        remaining = materialize(keys.toDF(*key_names), "keys")
        for name, step in zip(key_names, steps, strict=True):
            ranked = with_offsets(
                remaining.select(name), [F.desc(name)], F.lit(1), "rank"
            )
            kth_key = ranked.filter(
                F.col("rank") == ceil(round(step.share * remaining.count(), 6)) - 1
            )
            thresholds.append(
                min((row[name] for row in kth_key.collect()), default=np.inf)
            )
            remaining = remaining.filter(F.col(name) >= thresholds[-1])
    return thresholds
