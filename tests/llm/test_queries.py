from hashlib import sha256

import pytest

from afterglow.crosscheck import load_duckdb_sql
from afterglow.llm import queries
from tests.llm.corpora import documents
from tests.support.tables import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.boilerplate_lines, queries.benchmark_overlap],
)
def test_query_matches_duckdb_reference(spark, data_dir, query):
    columns, expected = run_sql(data_dir / "sf0.01", load_duckdb_sql(query))
    result_df = query(spark, data_dir / "sf0.01")
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def test_removes_repeated_passages_of_at_least_400_bytes_regardless_of_word_count(
    spark, tmp_path
):
    # Both passages are synthetic and contain 80 words.
    short = " ".join(f"s{number:03}" for number in range(80))
    long = short.replace("s", "l") + "."
    assert (len(short), len(long)) == (399, 400)
    texts = [
        f"({long})",
        f"[{long}]",
        f"({short})",
        f"[{short}]",
        short.replace("s", "u") + "!?",
    ]
    rows = [(doc_id, text, "s") for doc_id, text in enumerate(texts)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_removals = [
        (400, 1, "()"),
        (400, 1, "[]"),
        *((0, 0, text) for text in texts[2:]),
    ]
    repeated_words = [78, 78, 78, 78, 0]
    expected = [
        (
            n,
            len(texts[n]),
            n_removed,
            n_spans,
            sha256(cleaned.encode()).hexdigest(),
            repeated_words[n],
        )
        for n, (n_removed, n_spans, cleaned) in enumerate(expected_removals)
    ]
    assert_same_rows(queries.repeated_passages(spark, tmp_path).collect(), expected)
