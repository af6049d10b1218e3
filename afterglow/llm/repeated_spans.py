"""Exact substring deduplication using a depth-limited suffix sort.

Only the first ``depth`` bytes of each suffix (its window) are compared. Windows are sorted with an
MSD radix sort that discards singleton groups after each pass. The groups that remain after the
last digit are exactly the duplicate windows.

The first digit, used as the partition key, is the window's anchor: its minimizer, the lowest hash
among its fixed-length substrings. As with a prefix, equal windows have equal anchors. Unlike a
prefix, an anchor is usually shared by adjacent windows, so they are shuffled as a single run, and
a run's text is fetched only if its anchor occurs more than once. The remaining digits are the
window's actual bytes, so hash collisions never cause an incorrect removal.

Repeated word sequences are found with the same sort, after encoding each word as a fixed-width
hash so that length is measured in words instead of bytes.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from afterglow.llm.frames import checkpointed, row_key, join_document_results
from afterglow.llm.words import (
    HASH_MULTIPLIER,
    TextBuffer,
    counts_to_bounds,
    sliding_uint64_view,
    find_words,
    hash_words,
    iter_text_chunks,
    merge_ranges,
    bounds_to_group_ids,
    positions_in_groups,
    splitmix64_finalize,
)
from afterglow.operators.joins import skew_aware_join, union_all
from afterglow.scratch import materialize, materialize_and_count

# An anchor with more windows than this is salted into buckets (cells), each sorted independently.
CELL_WINDOWS = 1 << 18
RUN_WINDOWS = 1 << 12
# Long texts are split into overlapping pieces of this many windows to bound array sizes per task.
PIECE_WINDOWS = 1 << 18
_ANCHOR_CHUNK_BYTES = 1 << 15
_WORD_BYTES = 4

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_TEXT_TYPE = pa.struct(
    {"n_bytes": pa.int64(), "removed_spans": _SPANS_TYPE, "kept_bytes": pa.binary()}
)
_REPEATED_WORDS_TYPE = pa.struct(
    {"n_repeated_words": pa.int64(), "repeated_word_spans": _SPANS_TYPE}
)


def remove_repeated_spans(
    docs: DataFrame,
    depth: int = 400,
    cell_windows: int = CELL_WINDOWS,
    word_depth: int | None = None,
) -> DataFrame:
    """Remove repeated spans, adding ``n_bytes``, ``removed_spans`` (half-open) and ``kept_bytes``.

    A byte of the UTF-8 text is removed if it is part of a ``depth``-byte substring that also occurs
    at another position, in the same or another document. All occurrences are removed, including
    overlapping ones, and matches never cross document boundaries. A span may end inside a
    multi-byte character, so ``kept_bytes`` is binary.

    Null text is treated as empty, and text shorter than ``depth`` is unchanged. Long texts are
    searched in full. Duplicate rows count as separate occurrences, and no ID column is required.
    All input rows and columns are preserved, and empty input produces empty output.

    If ``word_depth`` is set, the columns from :func:`find_repeated_words` are also added. They are
    computed on the original text and do not affect what is removed.
    """

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        cleaned = []
        for text, spans in zip(texts.cast(pa.large_binary()), span_lists, strict=True):
            data = text.as_py() or b""
            spans = merge_ranges(
                [(span["start"], span["end"]) for span in spans.as_py() or ()]
            )
            bounds = [0, *(bound for span in spans for bound in span), len(data)]
            kept_bytes = b"".join(
                data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            )
            cleaned.append((len(data), spans, kept_bytes))
        return pa.array(cleaned, _CLEANED_TEXT_TYPE)

    def clean_text(spans: Column) -> Column:
        return F.arrow_udf(remove_spans, from_arrow_type(_CLEANED_TEXT_TYPE))(
            "text", spans
        )

    spans_df = _repeats(docs, F.col("text").cast("binary"), depth, cell_windows)
    if word_depth is not None:
        docs = find_repeated_words(docs, word_depth, cell_windows)
    return join_document_results(docs, spans_df, clean_text)


def find_repeated_words(
    docs: DataFrame, depth: int = 50, cell_windows: int = CELL_WINDOWS
) -> DataFrame:
    """Add ``n_repeated_words`` and ``repeated_word_spans`` (half-open ranges of word indices).

    A word is repeated if it is part of a ``depth``-word sequence that also occurs at another
    position, in the same or another document. Matching is case-sensitive and ignores whitespace
    differences. Words are compared by 32-bit hash: there are no false negatives, and two windows
    that differ in one word collide with a probability of about one in four billion.

    Nulls, short and long texts, and duplicate rows are handled as in :func:`remove_repeated_spans`.
    """

    def to_word_spans(span_lists: pa.Array) -> pa.Array:
        results = []
        for spans in span_lists.to_pylist():
            # Only word-aligned windows count, so trim spans to word boundaries before merging.
            aligned = [
                (-(-s["start"] // _WORD_BYTES), s["end"] // _WORD_BYTES) for s in spans
            ]
            ranges = merge_ranges(
                [(start, end) for start, end in aligned if end - start >= depth]
            )
            results.append((sum(end - start for start, end in ranges), ranges))
        return pa.array(results, _REPEATED_WORDS_TYPE)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for the length filter.
    word_hashes = F.arrow_udf(_encode_word_hashes, "binary").asNondeterministic()(
        "text"
    )
    spans_df = _repeats(docs, word_hashes, depth * _WORD_BYTES, cell_windows)
    result_type = from_arrow_type(_REPEATED_WORDS_TYPE)
    word_spans_df = spans_df.select(
        "row", F.arrow_udf(to_word_spans, result_type)("spans")
    )
    default = F.struct(F.lit(0), F.array()).cast(result_type)
    return join_document_results(
        docs, word_spans_df, lambda result: F.coalesce(result, default)
    )


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenation of its word hashes."""
    encoded = []
    for chunk in iter_text_chunks(texts):
        words = find_words(chunk)
        hashes = hash_words(chunk, words).astype(f"<u{_WORD_BYTES}")
        encoded += [part.tobytes() for part in np.split(hashes, words.bounds[1:-1])]
    return pa.array(encoded, pa.binary())


@checkpointed
def _repeats(
    docs: DataFrame, content: Column, depth: int, cell_windows: int
) -> DataFrame:
    """Return the spans of duplicate windows in binary ``content``, for each document that has any.

    The cells of a salted anchor are sorted independently, which misses duplicates across cells.
    Each cell therefore emits one copy of every distinct window, and these are sorted again in the
    next iteration using longer, more selective anchors.
    """
    if depth < 1 or cell_windows < 4:
        raise ValueError("depth must be positive, and cell_windows at least 4")
    offsets = F.sequence(
        F.lit(0).cast("long"), F.length("bytes") - depth, F.lit(PIECE_WINDOWS)
    )
    pieces_df = (
        docs.select(row_key().alias("row"), content.alias("bytes"))
        .where(F.length("bytes") >= depth)
        .withColumn("origin", F.explode(offsets))
        .withColumn(
            "bytes",
            F.substring("bytes", F.col("origin") + 1, PIECE_WINDOWS + depth - 1),
        )
    )
    anchor_bytes = max(depth // 4, 1)
    span_dfs = []
    pending_count = True
    while pending_count:
        runs_df = _select_candidate_runs(pieces_df, depth, anchor_bytes, cell_windows)
        result_df, pending_count = materialize_and_count(
            _sort_cells(runs_df, depth), "sorted", F.isnotnull("bytes")
        )
        span_dfs.append(result_df.where(F.isnull("bytes")))
        pieces_df = result_df.where(F.isnotnull("bytes")).withColumnRenamed(
            "start", "origin"
        )
        anchor_bytes = depth - (depth - anchor_bytes) // 8
    spans = F.collect_set(F.struct("start", "end")).alias("spans")
    return union_all(span_dfs).groupBy("row").agg(spans)


def _select_candidate_runs(
    pieces_df: DataFrame, depth: int, anchor_bytes: int, cell_windows: int
) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once, with their bytes and cell."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = iter_text_chunks(batch["bytes"], _ANCHOR_CHUNK_BYTES)
            runs = pa.concat_arrays(
                [find_anchor_runs(chunk, depth, anchor_bytes) for chunk in chunks]
            )
            yield pa.record_batch({"piece": batch["piece"], "runs": runs})

    piece_key = F.struct("row", "origin", F.length("bytes").alias("length")).alias(
        "piece"
    )
    pieces_df = pieces_df.select(piece_key, "bytes")
    runs_ddl = (
        "runs array<struct<anchor: long, start: long, windows: long, sightings: long>>"
    )
    schema = StructType([pieces_df.schema["piece"], *StructType.fromDDL(runs_ddl)])
    runs_df = materialize(pieces_df.mapInArrow(extract_runs, schema), "runs").select(
        "piece", F.inline("runs")
    )
    repeated_anchors_df = (
        runs_df.groupBy("anchor")
        .agg(F.sum("sightings").alias("sightings"), F.sum("windows").alias("windows"))
        .where(F.col("sightings") > 1)
        .select("anchor", F.ceil(F.col("windows") / cell_windows).alias("cells"))
    )
    candidates_df = (
        skew_aware_join(
            runs_df, materialize(repeated_anchors_df, "anchors"), ["anchor"]
        )
        .groupBy("piece")
        .agg(
            F.collect_set(F.struct("anchor", "start", "windows", "cells")).alias("runs")
        )
    )
    run = F.col("run")
    start = F.col("piece.origin") + F.col("run.start")
    return (
        pieces_df.join(materialize(candidates_df, "wanted"), "piece")
        .withColumn("run", F.explode("runs"))
        .select(
            "piece.row",
            start.alias("start"),
            F.substring("bytes", run.start + 1, run.windows + depth - 1).alias("bytes"),
            "run.anchor",
            F.pmod(F.xxhash64("piece.row", start), run.cells).alias("cell"),
            (run.cells > 1).alias("split"),
        )
    )


def find_anchor_runs(texts: TextBuffer, depth: int, anchor_bytes: int) -> pa.ListArray:
    """Return each text's runs of consecutive windows that share an anchor.

    Texts must be at least ``depth`` bytes long. ``sightings`` is the number of positions at which
    the anchor occurs within the run, which can be large for periodic text.
    """
    hashes = _hash_byte_ngrams(texts.data, anchor_bytes)
    index_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, depth - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])

    is_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
    text_starts = texts.bounds[:-1]
    text_ends = texts.bounds[1:] - depth
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    text_ids = np.searchsorted(texts.bounds, starts, "right") - 1
    in_text = starts < text_ends[text_ids]
    starts = starts[in_text]
    text_ids = text_ids[in_text]
    ends = np.minimum(np.append(starts[1:], len(minimizers)), text_ends[text_ids])
    anchors = hashes[minimizers[starts] & index_mask]
    offsets = starts - text_starts[text_ids]

    run_starts = np.flatnonzero(
        _key_change_mask(text_ids, anchors, offsets // RUN_WINDOWS)
    )
    fields = {
        "anchor": anchors[run_starts].view(np.int64),
        "start": offsets[run_starts],
        "windows": np.add.reduceat(ends - starts, run_starts),
        "sightings": np.diff(run_starts, append=len(starts)),
    }
    bounds = np.searchsorted(text_ids[run_starts], np.arange(len(texts.bounds)))
    return pa.ListArray.from_arrays(bounds, pa.record_batch(fields).to_struct_array())


def _hash_byte_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-byte n-gram starting at each position."""
    base_size = min(size, 8)
    hashes = splitmix64_finalize(
        sliding_uint64_view(data) << np.uint64(64 - 8 * base_size)
    )[: len(data) - base_size + 1]
    for step in _doubling_steps(base_size, size):
        left = hashes[:-step]
        hashes = (left ^ left >> np.uint64(29)) * HASH_MULTIPLIER + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the array shifts that grow a sliding window to ``target_width`` by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever a key differs from its previous value."""
    changed = np.ones(len(keys[0]), bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return changed


def _sort_cells(runs_df: DataFrame, depth: int) -> DataFrame:
    """Sort each cell and return duplicate spans, plus spans to sort again with ``bytes`` set."""

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            yield from _sort_runs(batch, depth)

    schema = StructType(
        [runs_df.schema["row"], *StructType.fromDDL("start long, end long")]
    )
    partitioned_df = runs_df.repartition("anchor", "cell").sortWithinPartitions(
        "anchor", "cell"
    )
    return partitioned_df.mapInArrow(sort_partition, schema.add("bytes", "binary"))


def _cell_start_mask(runs: pa.RecordBatch) -> np.ndarray:
    return _key_change_mask(runs["anchor"].to_numpy(), runs["cell"].to_numpy())


def _rebatch_by_cell(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted runs into batches about the size of a full cell, never splitting a cell."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(_cell_start_mask(batch))
        byte_offsets = counts_to_bounds(pc.binary_length(batch["bytes"]).to_numpy())[
            starts
        ]
        bounds = starts[_key_change_mask(byte_offsets // CELL_WINDOWS)]
        yield from (
            batch[start:end] for start, end in zip(bounds, bounds[1:], strict=False)
        )
        pending = [batch[bounds[-1] :]]
    yield from pending


def _sort_runs(runs: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    # Runs with identical bytes are duplicates in full, so only one copy needs to be sorted.
    encoded = runs["bytes"].dictionary_encode()
    run_codes = encoded.indices.to_numpy()
    _, unique_runs, run_counts = np.unique(
        run_codes, return_index=True, return_counts=True
    )
    (texts,) = iter_text_chunks(encoded.dictionary, np.inf)
    window_counts = np.diff(texts.bounds) - depth
    window_codes = bounds_to_group_ids(counts_to_bounds(window_counts))
    offsets = positions_in_groups(window_counts)
    anchor_ids = np.cumsum(_key_change_mask(runs["anchor"].to_numpy()))[unique_runs]
    duplicate_windows, is_first = find_duplicate_windows(
        texts.data,
        texts.bounds[window_codes] + offsets,
        anchor_ids[window_codes],
        depth,
    )

    def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = np.flatnonzero(mask)
        starts = np.flatnonzero(
            _key_change_mask(window_codes[indices], indices - np.arange(len(indices)))
        )
        first_windows = indices[starts]
        return (
            unique_runs[window_codes[first_windows]],
            offsets[first_windows],
            np.diff(starts, append=len(indices)),
        )

    is_duplicate = np.zeros(len(window_codes), bool)
    is_duplicate[duplicate_windows] = True
    duplicate_runs = np.flatnonzero(run_counts[run_codes] > 1)
    yield _spans_to_record_batch(
        runs,
        duplicate_runs,
        np.zeros_like(duplicate_runs),
        window_counts[run_codes[duplicate_runs]],
        depth,
    )
    yield _spans_to_record_batch(
        runs, *mask_to_spans(is_duplicate & (run_counts == 1)[window_codes]), depth
    )

    needs_recheck = runs["split"].to_numpy(zero_copy_only=False)[unique_runs][
        window_codes
    ]
    needs_recheck[duplicate_windows[~is_first]] = False
    yield _spans_to_record_batch(
        runs, *mask_to_spans(needs_recheck), depth, with_bytes=True
    )


def _spans_to_record_batch(
    runs: pa.RecordBatch,
    run_indices: np.ndarray,
    offsets: np.ndarray,
    window_counts: np.ndarray,
    depth: int,
    with_bytes: bool = False,
) -> pa.RecordBatch:
    """Build a batch of spans from their run indices, offsets within the run, and window counts."""
    run_starts = runs["start"].to_numpy()[run_indices]
    ends = offsets + window_counts + depth - 1
    data = [None] * len(run_indices)
    if with_bytes:
        spans = zip(run_indices, offsets, ends, strict=True)
        data = [runs["bytes"][run].as_py()[start:end] for run, start, end in spans]
    columns = {
        "row": runs["row"].take(run_indices),
        "start": run_starts + offsets,
        "end": run_starts + ends,
    }
    return pa.record_batch(columns | {"bytes": pa.array(data, runs["bytes"].type)})


def find_duplicate_windows(
    data: np.ndarray, starts: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate windows within each group by radix sorting eight bytes per pass.

    Windows begin at ``starts``, and ``groups`` must be in ascending order. Returns the indices of
    duplicate windows in sort order, and a mask marking the first of each set of equal windows.
    """
    digits = sliding_uint64_view(data, ">")
    indices = np.arange(len(starts))
    is_first = _key_change_mask(groups)
    for offset in range(0, depth, 8):
        excess_bits = np.uint64(8 * max(offset + 8 - depth, 0))
        digit = digits[offset:][starts[indices]] >> excess_bits
        is_mismatch = _key_change_mask(digit) & ~is_first
        if is_mismatch.any():
            group_ids = np.cumsum(is_first)
            unsorted = np.flatnonzero(
                np.bincount(group_ids[is_mismatch], minlength=group_ids[-1] + 1)[
                    group_ids
                ]
            )
            order = unsorted[np.lexsort((digit[unsorted], group_ids[unsorted]))]
            indices[unsorted], digit[unsorted] = indices[order], digit[order]
            is_first |= _key_change_mask(digit)
        is_singleton = is_first & np.append(is_first[1:], True)
        if is_singleton.any():
            indices = indices[~is_singleton]
            is_first = is_first[~is_singleton]
    return indices, is_first
