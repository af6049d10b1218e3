"""Detect benchmark contamination in documents using an Aho-Corasick automaton.

Items and documents are normalised the same way: ASCII letters are lowercased, and each run of
non-alphanumeric ASCII characters becomes one space. The automaton holds the word n-grams of all
items, so each text is scanned once regardless of the number of items.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from afterglow.llm.frames import (
    checkpointed,
    row_key,
    with_struct_fields,
    join_document_results,
    with_offsets,
)
from afterglow.llm.words import (
    TextBuffer,
    WordSpans,
    counts_to_bounds,
    find_words,
    iter_text_chunks,
    lowered,
    merge_ranges,
)
from afterglow.operators.joins import union_all
from afterglow.scratch import materialize

# Each task builds its own automaton, which needs roughly 100 times the memory of its items.
MAX_AUTOMATON_BYTES = 1 << 20

_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_REPORT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "word_spans": _RANGES_TYPE,
        "char_spans": _RANGES_TYPE,
    }
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = 10,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their overlap with the benchmark ``items``, which need an ``item_id``.

    Each item column in ``text_cols``, such as a question or answer, is split into n-grams of
    ``window`` words, or used whole if shorter. A document word counts as a hit if it is part of a
    matching n-gram. The added columns are ``n_words``, ``n_hit``, the sorted ``item_ids`` as
    strings, and the matches as half-open ranges of words (``word_spans``) and of characters in the
    original text (``char_spans``).

    Items are broadcast if their total size is at most ``max_automaton_bytes``. A larger benchmark
    is searched in blocks of that size, with the same result.

    Null and wordless texts produce no words or n-grams. Long texts are not truncated. An n-gram
    shared by several items matches all of them. Items with a null ID match but are not listed, and
    listed IDs are deduplicated. All rows and columns of ``docs`` are preserved. An empty benchmark
    produces no hits.
    """
    if window < 1:
        raise ValueError("window must be positive")
    passages = items.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_cols)).alias("text")
    ).where(F.col("text") != "")
    passages = passages.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text"))
    )
    if (passages.agg(F.sum("bytes")).first()[0] or 0) <= max_automaton_bytes:
        return with_struct_fields(docs, _match_passages(passages, window))
    return join_document_results(
        docs,
        _hits_by_block(docs, passages, window, max_automaton_bytes),
        _merge_reports,
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs``, unchanged, in which :func:`find_contamination` finds no hits."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    return (
        find_contamination(packed, items, **options)
        .where(F.col("n_hit") == 0)
        .select("doc.*")
    )


def _match_passages(passages: DataFrame, window: int) -> Column:
    """Return a match report for ``text``. ``passages`` must be small enough to broadcast."""
    broadcast_passages = passages.sparkSession.sparkContext.broadcast(
        passages.toArrow()
    )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(broadcast_passages.value, window)
        for texts in batches:
            reports = [
                report
                for chunk in iter_text_chunks(texts)
                for report in _scan(chunk, automaton)
            ]
            yield pa.array(reports, _REPORT_TYPE)

    return F.arrow_udf(search, from_arrow_type(_REPORT_TYPE)).asNondeterministic()(
        "text"
    )


@checkpointed
def _hits_by_block(
    docs: DataFrame, passages: DataFrame, window: int, size: int
) -> DataFrame:
    indexed_passages = with_offsets(passages, ["item_id", "text"], "bytes", "offset")
    block_matches = []
    for start in range(0, indexed_passages.agg(F.max("offset")).first()[0] + 1, size):
        block = indexed_passages.where(F.col("offset").between(start, start + size - 1))
        reports = docs.select(
            row_key().alias("row"), _match_passages(block, window).alias("report")
        )
        block_matches.append(
            materialize(reports.where(F.col("report.n_hit") > 0), "hits")
        )
    return union_all(block_matches).groupBy("row").agg(F.collect_set("report"))


def _merge_reports(block_reports: Column) -> Column:
    """Merge the per-block reports for ``text`` into a single report."""

    def combine(texts: pa.Array, reports: pa.Array) -> pa.Array:
        combined = []
        for chunk in iter_text_chunks(texts):
            _, words = _normalise_texts(chunk)
            for text_index in range(len(chunk.bounds) - 1):
                parts = reports[len(combined)].as_py() or []
                spans = [
                    (s["start"], s["end"]) for part in parts for s in part["word_spans"]
                ]
                item_ids = {item_id for part in parts for item_id in part["item_ids"]}
                combined.append(
                    _build_report_fields(chunk, words, text_index, spans, item_ids)
                )
        return pa.array(combined, _REPORT_TYPE)

    combine_udf = F.arrow_udf(
        combine, from_arrow_type(_REPORT_TYPE)
    ).asNondeterministic()
    return combine_udf("text", block_reports)


def _normalise_texts(texts: TextBuffer) -> tuple[str, WordSpans]:
    """Return lowercase, space-delimited words (one character per byte) and their original spans."""
    data = lowered(texts).data
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    words = find_words(texts, in_word)
    data[words.ends], in_word[words.ends] = ord(" "), True
    return " " + data[in_word].tobytes().decode("latin-1"), words


def _build_automaton(passages: pa.Table, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each space-padded n-gram to its word count and item IDs."""
    id_iter = iter(passages["item_id"].to_pylist())
    ids_by_ngram = defaultdict(set)
    for chunk in iter_text_chunks(passages["text"].combine_chunks()):
        normalised, words = _normalise_texts(chunk)
        space_offsets = counts_to_bounds(words.ends - words.starts + 1).tolist()
        for first, end in pairwise(words.bounds.tolist()):
            item_id = next(id_iter)
            length = min(window, end - first)
            for start in range(first, end - length + 1) if length else ():
                ids_by_ngram[
                    normalised[space_offsets[start] : space_offsets[start + length] + 1]
                ].add(item_id)
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, item_ids - {None}))
    automaton.make_automaton()
    return automaton


def _scan(texts: TextBuffer, automaton: ahocorasick.Automaton) -> Iterator[tuple]:
    normalised, words = _normalise_texts(texts)
    space_offsets = counts_to_bounds(words.ends - words.starts + 1)
    for text_index, (first, end) in enumerate(pairwise(words.bounds.tolist())):
        doc_text = normalised[space_offsets[first] : space_offsets[end] + 1]
        spans, matched_ids = [], set()
        for last_char, (length, item_ids) in (
            automaton.iter(doc_text) if len(automaton) else ()
        ):
            span_end = (
                int(space_offsets.searchsorted(space_offsets[first] + last_char))
                - first
            )
            spans.append((span_end - length, span_end))
            matched_ids |= item_ids
        yield _build_report_fields(texts, words, text_index, spans, matched_ids)


def _build_report_fields(
    texts: TextBuffer,
    words: WordSpans,
    text_index: int,
    spans: list[tuple[int, int]],
    item_ids: Iterable[str],
) -> tuple:
    """Build the report fields for one text from its matched word ``spans``."""
    first, end = words.bounds[text_index : text_index + 2].tolist()
    spans, char_spans = merge_ranges(spans), []
    if spans:
        byte_start, byte_end = texts.bounds[text_index : text_index + 2]
        char_offsets = counts_to_bounds(texts.data[byte_start:byte_end] & 0xC0 != 0x80)
        starts = char_offsets[words.starts[first:end] - byte_start].tolist()
        ends = char_offsets[words.ends[first:end] - byte_start].tolist()
        char_spans = [
            (starts[span_start], ends[span_end - 1]) for span_start, span_end in spans
        ]
    return (
        end - first,
        sum(b - a for a, b in spans),
        sorted(item_ids),
        spans,
        char_spans,
    )
