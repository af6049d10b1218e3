"""Document scoring with a recurrent language model trained on the corpus itself.

Tokens are ASCII-lowercased words plus one end token per document. They are counted exactly, keyed
by 64-bit hash. The most frequent words make up the network's vocabulary. All other words map to a
single rare token and split its probability by count, so a score is the text's true log probability.

Training runs for one epoch, split into a few phases. In each phase, every task trains a replica of
the network on its own partition, and the replicas' weights are then averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.functions.columns import fill_null
from afterglow.llm.frames import unused_column_name, hash_uniform, with_struct_fields
from afterglow.llm.gru import END_TOKEN, BPTT_STEPS, Gru, init_unigram_weights
from afterglow.llm.neural import Adam
from afterglow.llm.words import (
    counts_to_bounds,
    find_words,
    hash_words,
    iter_text_chunks,
    lowered,
    bounds_to_group_ids,
)
from afterglow.operators.joins import skew_aware_join
from afterglow.scratch import materialize

# Pseudocount for additive smoothing. Also used as the combined count of all unseen words.
SMOOTHING = 0.5
# Maximum number of word counts to broadcast. Long-tail counts are looked up with a join.
HEAD_VOCAB_SIZE = 1 << 18
NETWORK_VOCAB_SIZE = 1 << 13
MIN_NETWORK_COUNT = 5
NUM_CLASSES = 48
# (cumulative fraction of documents, learning rate) for each phase.
TRAINING_PHASES = ((0.05, 0.03), (0.25, 0.02), (1.0, 0.01))

_RARE, _FIRST_WORD = 1, 2
_MIN_UPDATES, _MAX_LANES = 100, 1024
_FAN_IN = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-word ``counts``, the head vocabulary sorted by frequency, and the network parameters."""

    counts: DataFrame
    n_docs: int
    n_tokens: int
    n_types: int
    head_words: np.ndarray
    head_counts: np.ndarray
    frequencies: np.ndarray
    class_bounds: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    head_words: int = HEAD_VOCAB_SIZE,
    network_words: int = NETWORK_VOCAB_SIZE,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train the network on every token in ``docs``.

    Null and empty texts are a single end token, and duplicate rows are each counted. Frequency ties
    are broken by hash. With empty input, every text has probability 1. The counts are independent
    of how ``docs`` is partitioned; the network weights vary slightly with it.
    """
    counts = materialize(_count_words(docs), "counts")
    n_docs = docs.count()
    n_words, n_distinct = counts.agg(fill_null(F.sum("count"), 0), F.count("*")).first()
    n_tokens = n_words + n_docs
    n_types = n_distinct + min(n_docs, 1)
    words, head_counts = _get_top_words(counts, head_words)

    vocab_counts = head_counts[:network_words]
    vocab_counts = vocab_counts[vocab_counts >= MIN_NETWORK_COUNT] + SMOOTHING
    end_count = n_docs + SMOOTHING
    rare_count = n_words + SMOOTHING * (n_distinct + 1) - vocab_counts.sum()
    frequencies = np.concatenate([[end_count, rare_count], vocab_counts])
    class_bounds = _compute_class_bounds(vocab_counts)
    weights = init_unigram_weights(frequencies, class_bounds, seed)
    split_key = hash_uniform(F.lit(seed), "doc_id", "text")
    for (start, _), (stop, learning_rate) in pairwise([(0.0, None), *TRAINING_PHASES]):
        phase_docs = docs.where((split_key > start) & (split_key <= stop))
        weights = _train_phase(
            phase_docs, words[: len(vocab_counts)], class_bounds, weights, learning_rate
        )
    return LanguageModel(
        counts,
        n_docs,
        n_tokens,
        n_types,
        words,
        head_counts,
        frequencies,
        class_bounds,
        weights,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to each row and drop ``text``.

    ``score`` is the log10 probability of the full text under the network, with the hidden state
    carried across all tokens. ``base_score`` is the same under the smoothed unigram model.
    ``n_known`` counts the tokens seen in training. Null and empty texts are a single end token. No
    ID column is required, duplicate rows get the same scores, and empty input gives empty output.
    """
    row_id_col, stats_col, tail_col = (
        unused_column_name(docs, prefix) for prefix in ("row", "sums", "tail")
    )
    network_vocab_size = len(model.frequencies) - _FIRST_WORD
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.head_words, model.head_counts, model.weights, model.class_bounds)
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, counts, weights, class_bounds = model_broadcast.value
        word_index = pd.Index(words)
        network = Gru(weights, class_bounds)
        log_counts = np.append(np.log10(counts + SMOOTHING), 0)
        for texts in batches:
            yield _score_batch(
                texts, word_index, log_counts, network_vocab_size, network
            )

    fields = (
        "n_tokens long, network double, counts double, rare_counts double, n_rare long"
    )
    score_udf = F.arrow_udf(score_batches, f"{fields}, tail array<long>")
    with_stats = docs.withColumns(
        {stats_col: score_udf("text"), row_id_col: F.monotonically_increasing_id()}
    )
    scored = materialize(with_stats.drop("text"), "scores")

    tail_words = scored.select(
        row_id_col, F.explode(F.col(stats_col).tail).alias("word")
    )
    tail_stats = F.struct(
        F.sum(F.log10(fill_null("count", 0) + SMOOTHING)).alias("counts"),
        F.count_if(F.isnull("count")).alias("unseen"),
    )
    tail_by_row = skew_aware_join(tail_words, model.counts, ["word"], "left").groupBy(
        row_id_col
    )
    joined = scored.join(
        tail_by_row.agg(tail_stats.alias(tail_col)), row_id_col, "left"
    )

    stats = F.col(stats_col)
    tail_log_counts = fill_null(F.col(tail_col).counts, 0.0)
    log_total = log10(model.n_tokens + SMOOTHING * (model.n_types + 1))
    base_score = (
        stats.counts
        + tail_log_counts
        + log10(model.frequencies[END_TOKEN])
        - stats.n_tokens * log_total
    )
    rare_log_prob = (
        stats.rare_counts
        + tail_log_counts
        - stats.n_rare * log10(model.frequencies[_RARE])
    )
    n_unseen = fill_null(F.col(tail_col).unseen, 0) + int(model.n_docs == 0)
    result = F.struct(
        stats.n_tokens.alias("n_tokens"),
        (stats.n_tokens - n_unseen).alias("n_known"),
        base_score.alias("base_score"),
        (stats.network + rare_log_prob if model.n_docs else base_score).alias("score"),
    )
    return with_struct_fields(joined, result).drop(row_id_col, stats_col, tail_col)


def _iter_word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word hashes and per-text bounds for each chunk of texts."""
    for chunk in map(lowered, iter_text_chunks(texts)):
        words = find_words(chunk)
        yield hash_words(chunk, words).view(np.int64), words.bounds


def _ranks_to_tokens(
    ranks: np.ndarray, bounds: np.ndarray, network_vocab_size: int
) -> np.ndarray:
    """Map frequency ranks (-1 for tail words) to token IDs, adding an end token after each text."""
    token_ids = np.where(
        (ranks >= 0) & (ranks < network_vocab_size), ranks + _FIRST_WORD, _RARE
    )
    return np.insert(token_ids.astype(np.int32), bounds[1:], END_TOKEN)


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = pa.chunked_array(
                [words for words, _ in _iter_word_hashes(batch.column(0))]
            )
            yield pa.record_batch(hashes.value_counts().flatten(), ["word", "count"])

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _get_top_words(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` words and their counts, most frequent first.

    Words tied at the cutoff are included only if they all fit.
    """
    # Safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    histogram = counts.groupBy("count").agg(F.count("*")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    count_values, words_per_count = map(np.asarray, histogram.columns)
    cutoff = count_values[np.cumsum(words_per_count) > limit].max(initial=0)
    head = counts.where(F.col("count") > int(cutoff)).toArrow()
    words, word_counts = head.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).columns
    return np.asarray(words), np.asarray(word_counts)


def _compute_class_bounds(frequencies: np.ndarray) -> np.ndarray:
    """Return the bounds of word classes balanced by the sum of sqrt(frequency).

    The first two classes hold only the end token and the rare token, respectively.
    """
    cumulative_mass = np.cumsum(np.sqrt(frequencies))
    splits = np.searchsorted(
        cumulative_mass,
        np.linspace(0, cumulative_mass.max(initial=0), NUM_CLASSES + 1),
        "right",
    )
    return np.unique([END_TOKEN, _RARE, _FIRST_WORD, *(splits + _FIRST_WORD)])


def _train_phase(
    docs: DataFrame,
    words: np.ndarray,
    class_bounds: np.ndarray,
    weights: np.ndarray,
    learning_rate: float,
) -> np.ndarray:
    """Train a replica of ``weights`` per partition and return the token-weighted average."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast((words, weights))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_index = pd.Index(model_broadcast.value[0])
        network = Gru(model_broadcast.value[1].copy(), class_bounds)
        optimizer = Adam(network.vector, damping=1e-5)
        n_tokens = 0
        for batch in batches:
            chunks = _iter_word_hashes(batch.column(0))
            tokens = np.concatenate(
                [
                    _ranks_to_tokens(
                        word_index.get_indexer(hashes), bounds, len(word_index)
                    )
                    for hashes, bounds in chunks
                ]
            )
            batch_size = int(
                np.clip(len(tokens) // (_MIN_UPDATES * BPTT_STEPS), 32, _MAX_LANES)
            )
            for gradient in network.gradients(tokens, batch_size):
                optimizer.step(
                    gradient, learning_rate * (batch_size / _MAX_LANES) ** 0.25
                )
            n_tokens += len(tokens)
        if n_tokens:
            yield _serialize_weights(network.vector, n_tokens)

    replicas = docs.select("text").mapInArrow(
        train_partition, "weights binary, tokens long"
    )
    n_partitions = docs.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = -(-n_partitions // _FAN_IN)
        replicas = replicas.repartition(n_partitions).mapInArrow(
            _average_weights, replicas.schema
        )
    for average in _average_weights(replicas.toArrow().to_batches()):
        weights = np.frombuffer(average["weights"][0].as_py(), np.float32)
    return weights


def _serialize_weights(weights: np.ndarray, n_tokens: int) -> pa.RecordBatch:
    return pa.record_batch(
        {"weights": [weights.astype(np.float32).tobytes()], "tokens": [n_tokens]}
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weighted_sum, total_tokens = 0.0, 0
    for batch in batches:
        for weights, n_tokens in zip(
            batch["weights"], batch["tokens"].to_pylist(), strict=True
        ):
            weighted_sum += np.frombuffer(weights.as_py(), np.float32) * np.float64(
                n_tokens
            )
            total_tokens += n_tokens
    if total_tokens:
        yield _serialize_weights(weighted_sum / total_tokens, total_tokens)


def _score_batch(
    texts: pa.Array,
    word_index: pd.Index,
    log_counts: np.ndarray,
    network_vocab_size: int,
    network: Gru,
) -> pa.StructArray:
    """Return each text's network score, token counts, head-word log count sums and tail words."""
    tokens, stats_batches = [], []
    for words, bounds in _iter_word_hashes(texts):
        ranks = word_index.get_indexer(words)
        text_ids = bounds_to_group_ids(bounds)
        n_texts = len(bounds) - 1
        word_log_counts = log_counts[ranks]
        tail_indices = np.flatnonzero(ranks < 0)
        rare_indices = np.flatnonzero((ranks < 0) | (ranks >= network_vocab_size))
        stats = {
            "n_tokens": np.diff(bounds) + 1,
            "counts": np.bincount(text_ids, word_log_counts, n_texts).astype(
                np.float64
            ),
            "rare_counts": np.bincount(
                text_ids[rare_indices], word_log_counts[rare_indices], n_texts
            ).astype(np.float64),
            "n_rare": np.bincount(text_ids[rare_indices], minlength=n_texts),
            "tail": pa.ListArray.from_arrays(
                np.searchsorted(tail_indices, bounds), words[tail_indices]
            ),
        }
        tokens.append(_ranks_to_tokens(ranks, bounds, network_vocab_size))
        stats_batches.append(pa.record_batch(stats))
    stats = pa.concat_batches(stats_batches)
    bounds = counts_to_bounds(stats["n_tokens"].to_numpy())
    scores = network.log_likelihoods(np.concatenate(tokens), bounds)
    return stats.add_column(1, "network", pa.array(scores / log(10))).to_struct_array()
