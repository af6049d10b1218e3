from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from afterglow.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus of clean text, junk, duplicates and a leaked benchmark item."""
    rng = Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(rng, 120) for _ in range(150)]
    item = generate_text(rng, 30)
    rows = [(n, text, f"site{n % 3}") for n, text in enumerate(clean_texts)]
    rows += [
        (200 + n, generate_text(rng, 100, ["BUY", "!!!"]), "site0") for n in range(150)
    ]
    rows += [(400, clean_texts[0], "site1"), (401, f"{clean_texts[1]} ka", "site2")]
    rows += [
        (402, f"{generate_text(rng, 50)} {item} {generate_text(rng, 50)}", "site1"),
        *make_edge_case_rows(),
    ]
    labels = [(n, int(n < 200), 0) for n, *_ in rows[:300] if n % 5]
    tables = {
        "documents": documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus), name)
        assert tuple(docs.columns[:5]) == corpus_pipeline.DOCUMENT_COLUMNS
        results.append(docs.collect())
    selected, deduped, decontaminated = (
        {row.doc_id for row in rows} for rows in results[:3]
    )
    assert (
        selected >= {*range(150), 400, 401, 402}
        and len(selected & {*range(200, 350)}) < 40
    )
    assert (selected - deduped) - {*range(200, 350)} == {400, 401}
    assert deduped - decontaminated == {402}

    input_counts, mixed_counts = (
        Counter(row.source for row in rows for _ in words(row.text))
        for rows in results[2:4]
    )
    assert mixed_counts.total() == pytest.approx(
        input_counts.total(), abs=len(input_counts)
    )
    assert mixed_counts["site0"] == pytest.approx(3 * mixed_counts["site1"], abs=3)
    assert all(row.n_chars == len(row.text) for row in results[3])
    assert Counter(row[:5] for row in results[4]) == Counter(map(tuple, results[3]))
    assert len({(row.shard, row.slot) for row in results[4]}) == len(results[4])


def test_empty_corpus_produces_no_shards(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{corpus}/{name}.parquet")
        table.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
