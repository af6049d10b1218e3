from math import ceil, exp
from random import Random

import pytest
from pyspark.sql import functions as F

from afterglow.llm import importance_resampling
from afterglow.llm.corpus import read_corpus
from afterglow.llm.importance_resampling import (
    ResamplingStep,
    importance_resample,
    resample_by_labels,
)
from afterglow.llm.queries import quality_criteria
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from tests.support.tables import values


def test_keeps_clean_and_rejects_junk_and_toxic_held_out_text(spark, data_dir):
    folder = data_dir / "sf0.1"
    docs = read_corpus(spark, folder, "documents")
    labels = read_corpus(spark, folder, "labels")
    resampled = resample_by_labels(
        docs, labels.filter("doc_id % 4 > 0"), quality_criteria()
    )
    held_out = resampled.select("doc_id", "kept").join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    rates = (
        held_out.groupBy("quality", "toxic")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    keep_rates = {(quality, toxic): rate for quality, toxic, rate in rates}
    assert (
        keep_rates[1, 0] > 0.998 and keep_rates[0, 0] < 0.1 and keep_rates[1, 1] < 0.15
    )


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    """Return the documents, labels and collected resampling results left-joined to the labels."""
    folder = data_dir / "sf0.01"
    docs = read_corpus(spark, folder, "documents")
    labels = read_corpus(spark, folder, "labels")
    resampled = resample_by_labels(docs, labels, quality_criteria())
    return (
        docs.select("doc_id", "text"),
        labels,
        resampled.join(labels, "doc_id", "left").collect(),
    )


@pytest.mark.parametrize(
    "label", [(0, 0), (1, 1), (1, 0)], ids=["junk", "toxic", "clean"]
)
def test_selection_is_unchanged_when_a_third_of_rows_are_duplicates(
    spark, sample, label
):
    docs, labels, baseline = sample
    label_rows = [row for row in baseline if (row.quality, row.toxic) == label]
    median_row = sorted(label_rows, key=lambda row: sum(row.log_weights))[
        len(label_rows) // 2
    ]
    duplicates = spark.range(-len(baseline) // 2, 0).withColumn(
        "text", F.lit(median_row.text)
    )
    resampled = resample_by_labels(docs.union(duplicates), labels, quality_criteria())
    kept_by_id = dict(values(resampled, "doc_id", "kept"))
    assert [row.doc_id for row in baseline if kept_by_id[row.doc_id] != row.kept] == []
    assert {kept_by_id[doc_id] for doc_id in kept_by_id if doc_id < 0} == {
        label == (1, 0)
    }


def test_rejects_most_junk_and_toxic_text_with_few_labels(spark, data_dir):
    folder = data_dir / "sf0.001"
    docs = read_corpus(spark, folder, "documents")
    labels = read_corpus(spark, folder, "labels")
    resampled = resample_by_labels(docs, labels, quality_criteria()).join(
        labels, "doc_id"
    )
    rates = (
        resampled.groupBy("quality", "toxic")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    keep_rates = {(quality, toxic): rate for quality, toxic, rate in rates}
    assert keep_rates[1, 0] == 1 and keep_rates[0, 0] < 0.5 and keep_rates[1, 1] < 0.5


def test_result_is_unchanged_when_duplicates_exceed_broadcast_limit(
    sample, monkeypatch
):
    docs, labels, expected = sample
    monkeypatch.setattr(importance_resampling, "MAX_BROADCAST_KEYS", 0)
    resampled = resample_by_labels(docs, labels, quality_criteria()).collect()
    assert sorted(
        (row.doc_id, row.log_weights, row.kept) for row in resampled
    ) == sorted((row.doc_id, row.log_weights, row.kept) for row in expected)


def test_rejects_junk_with_imbalanced_labels(spark):
    # Both the clean text and the junk are synthetic.
    rng = Random(1)
    rows = [(n, generate_text(rng, 100), "s") for n in range(200)]
    rows += [(n, generate_text(rng, 100, ["BUY", "!!!"]), "s") for n in range(200, 600)]
    label_rows = [(n, int(n < 200), 0) for n in range(100, 210)]
    labels = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    resampled = resample_by_labels(documents(spark, rows), labels, quality_criteria())
    assert values(resampled.filter("kept"), "doc_id") == list(range(200))


def test_samples_exactly_k_rows_in_proportion_to_weights(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "EXAMPLE_NGRAMS", 1)
    docs = documents(
        spark, [(n, "ab"[n % 2], "s") for n in range(20_000)], clashing=False
    )
    target = documents(
        spark, [(n, "aaab"[n % 4], "s") for n in range(4000)], clashing=False
    )
    sampled = (
        importance_resample(docs, [ResamplingStep(target, 0.05)])
        .filter("kept")
        .collect()
    )
    assert len(sampled) == 1000
    assert {row.text: round(exp(row.log_weights[0]), 2) for row in sampled} == {
        "a": 1.5,
        "b": 0.5,
    }
    assert sum(row.text == "a" for row in sampled) == pytest.approx(745, abs=45)
    rerun = importance_resample(
        docs.repartition(3), [ResamplingStep(target, 0.05)]
    ).filter("kept")
    assert values(rerun, "doc_id") == sorted(row.doc_id for row in sampled)


def test_unseen_words_get_lower_weight_when_repeated_consecutively(spark):
    clean = [(n, f"fine{n} text{n}", "s") for n in range(200)]
    spam = [(200 + n, f"buy{n} buy{n}", "s") for n in range(200)]
    test_rows = [(-1, "new new word word", "s"), (-2, "new word new word", "s")]
    step = ResamplingStep(documents(spark, clean), 0.5)
    resampled = importance_resample(documents(spark, clean + spam + test_rows), [step])
    log_weights = {row.doc_id: row.log_weights[0] for row in resampled.collect()}
    assert log_weights[-1] < log_weights[-2] == 0


def test_preserves_edge_case_rows_and_selects_duplicates_consistently(spark):
    rng = Random(1)
    rows = [(n, generate_text(rng, 50), "s") for n in range(40)] + make_edge_case_rows()
    docs = documents(spark, rows)
    resampled = importance_resample(
        docs, [ResamplingStep(docs.limit(20), 0.5)]
    ).collect()
    assert len(resampled) == len(rows) and {row.size for row in resampled} == {"extra"}
    assert sum(row.kept for row in resampled) - ceil(len(rows) / 2) in (0, 1)
    assert len({row.kept for row in resampled if row.doc_id == 9020}) == 1


def test_keeps_all_non_blank_texts_without_valid_labels(spark):
    invalid_labels = [(9003, None, 0), (None, 1, 0)]
    labels = spark.createDataFrame(
        invalid_labels, "doc_id long, quality int, toxic int"
    )
    docs = documents(spark, make_edge_case_rows())
    resampled = resample_by_labels(docs, labels, quality_criteria()).collect()
    assert resampled and all(row.kept == bool(words(row.text)) for row in resampled)
    assert (
        resample_by_labels(documents(spark, []), labels, quality_criteria()).count()
        == 0
    )
