from collections import Counter
from itertools import compress, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterglow.llm.repeated_spans import (
    CELL_WINDOWS,
    find_duplicate_windows,
    find_repeated_words,
    remove_repeated_spans,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from tests.support.tables import assert_same_rows


def brute_force_span_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    cleaned_rows = []
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        keep_mask = np.ones(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                keep_mask[i : i + width] = False
        runs = [
            list(run)
            for keep, run in groupby(range(len(text)), keep_mask.__getitem__)
            if not keep
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        cleaned_rows.append(
            (doc_id, len(text), spans, bytes(compress(text, keep_mask)))
        )
    return cleaned_rows


@pytest.mark.parametrize(
    "depth, cell_windows", [(400, CELL_WINDOWS), (400, 64), (13, 32)]
)
def test_removed_spans_match_brute_force(spark, monkeypatch, depth, cell_windows):
    monkeypatch.setattr("afterglow.llm.repeated_spans.PIECE_WINDOWS", 700)
    rng = Random(depth)
    sizes = (depth - 1, depth, 3 * depth)
    random_strings = ["".join(rng.choices("abcdefgh", k=size)) for size in sizes]
    passages = [
        *random_strings,
        generate_text(rng, 90),
        "ab" * depth,
        "語" * (depth // 3),
    ]
    texts = [
        f"{generate_text(rng, n * 7 % 71)}{n}{rng.choice(passages)}{n}{generate_text(rng, n % 50)}"
        for n in range(100)
    ]
    repeated = generate_text(rng, 80)
    to_split = "".join(rng.choices("klmnopq", k=depth))
    texts += [
        f"{repeated}|{repeated}",
        to_split,
        to_split[:5],
        to_split[5:],
        "z" * depth,
        "y" * (depth + 1),
    ]
    rows = [(n, text, "s") for n, text in enumerate(texts)] + make_edge_case_rows()
    cleaned_df = remove_repeated_spans(documents(spark, rows), depth, cell_windows)
    actual = cleaned_df.select(
        "doc_id", "n_bytes", "removed_spans", "kept_bytes"
    ).collect()
    assert_same_rows(actual, brute_force_span_dedup(rows, depth))


def brute_force_repeated_words(rows: list[tuple], width: int) -> list[tuple]:
    texts = [tuple(words(text)) for _, text, _ in rows]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, *_), text in zip(rows, texts, strict=True):
        is_repeated = np.zeros(len(text), bool)
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                is_repeated[i : i + width] = True
        runs = [
            list(run)
            for hit, run in groupby(range(len(text)), is_repeated.__getitem__)
            if hit
        ]
        results.append(
            (doc_id, int(is_repeated.sum()), [(run[0], run[-1] + 1) for run in runs])
        )
    return results


@pytest.mark.parametrize("depth, cell_windows", [(50, CELL_WINDOWS), (50, 64), (3, 32)])
def test_repeated_words_match_brute_force(spark, monkeypatch, depth, cell_windows):
    monkeypatch.setattr("afterglow.llm.repeated_spans.PIECE_WINDOWS", 701)
    rng = Random(depth)
    passages = [
        generate_text(rng, size) for size in (depth - 1, depth, depth + 1, 3 * depth)
    ]
    passages += [passage.replace(" ", " \n\t") for passage in passages]
    texts = [
        f"{generate_text(rng, n * 7 % 71)} {n} {rng.choice(passages)} {n} {generate_text(rng, n % 50)}"
        for n in range(100)
    ]
    repeated, prefix, suffix, to_split = (generate_text(rng, depth) for _ in range(4))
    texts += [
        f"{repeated} | {repeated}",
        to_split,
        *to_split.split(" ", 1),
        "z " * depth,
        "y " * (depth + 1),
    ]
    # Put enough unique words between the same passages that some hashes share a prefix or suffix.
    texts += [f"{prefix} single{n} {suffix}" for n in range(1000)]
    rows = [(n, text, "s") for n, text in enumerate(texts)] + make_edge_case_rows()
    result_df = find_repeated_words(documents(spark, rows), depth, cell_windows)
    actual = result_df.select(
        "doc_id", "n_repeated_words", "repeated_word_spans"
    ).collect()
    assert_same_rows(actual, brute_force_repeated_words(rows, depth))


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_empty_or_blank_input_has_no_repeated_words(spark, texts):
    result_df = find_repeated_words(
        documents(spark, [(1, text, "s") for text in texts])
    )
    assert [row.n_repeated_words for row in result_df.collect()] == [0] * len(texts)


@settings(deadline=None, database=None)
@given(st.text("ab", min_size=30, max_size=200), st.integers(1, 20))
def test_radix_sort_returns_duplicate_windows_in_sorted_order(text, depth):
    windows = [text[i : i + depth] for i in range(len(text) - depth + 1)]
    starts = np.arange(len(windows))
    order, group_starts = find_duplicate_windows(
        np.frombuffer(text.encode(), np.uint8), starts, starts * 0, depth
    )
    duplicates = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[i] for i in order] == duplicates
    assert [windows[i] for i in order[group_starts]] == sorted(set(duplicates))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0
