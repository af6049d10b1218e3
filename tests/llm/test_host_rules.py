from collections import Counter
from random import Random

import pytest

from afterglow.llm.host_rules import (
    QUALITY_METRICS,
    fit_beta_prior,
    evaluate_quality_by_host,
    measure,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, words
from tests.support.tables import assert_same_rows, values


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    trigrams = [tuple(tokens[start : start + 3]) for start in range(len(tokens) - 2)]
    counts = Counter(trigrams)
    covered = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_quality_metrics_for_repetitive_and_edge_case_texts(spark):
    rng = Random(1)
    fragments = ["a", "A", "#|", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(120)]
    rows = [(n, text, "site") for n, text in enumerate(texts)] + make_edge_case_rows()
    result_df = evaluate_quality_by_host(documents(spark, rows), "source")
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text, _ in rows]
    assert_same_rows(result_df.select("doc_id", *QUALITY_METRICS).collect(), expected)
    assert values(result_df.filter("kept"), "doc_id") == [
        None,
        None,
        9007,
        9020,
        9020,
        9021,
        9021,
    ]


def test_rejects_spam_host_but_not_host_with_small_sample(spark):
    rng, rows = Random(2), []
    counts_by_url = {f"https://site{n}.example/": (40, 2 + n % 5) for n in range(30)}
    counts_by_url |= {
        "http://WWW.spam.example:80/a": (30, 27),
        "https://m.spam.example/?b": (30, 26),
    }
    counts_by_url |= {"unlucky.example": (3, 2)}
    for url, (n_docs, n_failed) in counts_by_url.items():
        for n in range(n_docs):
            rows.append(
                (len(rows), "buy now" if n < n_failed else generate_text(rng, 60), url)
            )
    results = evaluate_quality_by_host(documents(spark, rows), "source").collect()
    assert {row.domain for row in results if row.host_rejected} == {"spam.example"}
    assert all(
        row.kept == (not row.too_short and row.domain != "spam.example")
        for row in results
    )
    rates = {row.domain: row.host_failure_rate for row in results}
    assert (
        0.15 < rates["unlucky.example"] < 0.5 and 0.75 < rates["spam.example"] < 53 / 60
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = Random(3)
    sizes = [rng.choice([1, 5, 30, 200]) for _ in range(4000)] + [10**6]
    hosts = [(size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes]
    prior = fit_beta_prior(spark.createDataFrame(hosts, "n_docs long, n_failed long"))
    assert prior == pytest.approx((0.2, 10), rel=0.12)


def test_empty_input_returns_no_rows_and_metrics_use_no_python_udfs(spark):
    assert evaluate_quality_by_host(documents(spark, []), "source").count() == 0
    plan = measure(
        documents(spark, make_edge_case_rows()).repartition(2), "source"
    )._jdf.queryExecution()
    assert "Python" not in plan.toString()
