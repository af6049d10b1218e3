"""Words of a text: as columns, and as NumPy arrays over a whole Arrow batch inside a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName, fill_null

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Texts are worked on in pieces of about this size, which keeps temporary arrays in the CPU's cache.
CHUNK_BYTES = 1 << 19

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text: ColumnOrName) -> Column:
    return F.regexp_extract_all(fill_null(text, ""), F.lit(WORD_PATTERN), 0)


class TextBuffer(NamedTuple):
    """Whole texts as one array of bytes. Each is followed by a space that is not part of it."""

    data: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Byte ranges of words. Those of text ``i`` are numbered ``bounds[i]`` to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[TextBuffer]:
    """Consecutive texts of a string or binary array, a few at a time. No text is cut."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    nothing, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    bounds = counts_to_bounds(pc.binary_length(texts).to_numpy() + 1)
    first = 0
    while first < len(texts):
        last = max(
            first + 1, np.searchsorted(bounds, bounds[first] + chunk_bytes, "right") - 1
        )
        spaced = pc.binary_join_element_wise(texts[first:last], nothing, space)
        data = np.frombuffer(
            spaced.buffers()[2], np.uint8, bounds[last] - bounds[first]
        )
        yield TextBuffer(data, bounds[first : last + 1] - bounds[first])
        first = last


def lowered(texts: TextBuffer) -> TextBuffer:
    """``texts`` with A to Z in lower case, which moves no byte."""
    is_capital = texts.data - np.uint8(ord("A")) < 26
    return TextBuffer(texts.data | is_capital * np.uint8(32), texts.bounds)


def find_words(texts: TextBuffer, in_word: np.ndarray | None = None) -> WordSpans:
    """The runs of bytes that are ``in_word``, by default of those that are not white space."""
    if in_word is None:
        in_word = (texts.data != 32) & (texts.data - np.uint8(9) > 4)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(starts, ends, np.searchsorted(starts, texts.bounds))


def hash_words(texts: TextBuffer, words: WordSpans) -> np.ndarray:
    """A 64-bit hash of each word, taken eight bytes at a time."""
    eights = sliding_uint64_view(texts.data)
    sizes = words.ends - words.starts
    hashes = splitmix64_finalize(
        eights[words.starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
    )
    longer = np.flatnonzero(sizes > 8)
    counts = (sizes[longer] - 1) // 8
    word = np.repeat(longer, counts)
    skipped = 8 * (positions_in_groups(counts) + 1)
    masks = _BYTE_PREFIX_MASKS[np.minimum(sizes[word] - skipped, 8)]
    parts = eights[words.starts[word] + skipped] & masks
    parts = splitmix64_finalize(splitmix64_finalize(parts) + skipped.view(np.uint64))
    hashes[longer] += np.add.reduceat(parts, counts_to_bounds(counts)[:-1])
    return hashes + sizes.view(np.uint64) * HASH_MULTIPLIER


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """For each position of ``data``, the eight bytes from there on as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer, a permutation of the 64-bit numbers that mixes all their bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive groups of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_groups(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups of these sizes, its place in its group."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open ranges, as the fewest ranges in order."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
