from collections import defaultdict
from random import Random

import pytest

from afterglow.llm.line_dedup import remove_cross_site_lines
from afterglow.llm.words import WHITESPACE
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support.tables import assert_same_rows


def brute_force_line_dedup(rows: list[tuple], min_sites: int) -> list[tuple]:
    line_sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            line_sites[line.strip(WHITESPACE)].add(site)
    line_sites[""], cleaned_rows = set(), []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained = [
            line
            for line in lines
            if len(line_sites[line.strip(WHITESPACE)]) < min_sites
        ]
        cleaned_rows.append(
            (doc_id, text and "\n".join(retained), len(lines) - len(retained), "extra")
        )
    return cleaned_rows


@pytest.mark.parametrize("min_sites, sketch_bits", [(2, 12), (60, 12), (60, 6)])
def test_line_dedup_is_exact_even_with_low_precision_sketch(
    spark, min_sites, sketch_bits
):
    rng, rows = Random(1), []
    for site in range(130):
        lines = [f"on {count} sites" for count in range(site + 1, 131)] + [
            "",
            " ",
            f"own {site}",
        ]
        rng.shuffle(lines)
        rows.append(
            (
                site,
                "\n".join(" " * (site % 2) + line for line in lines * 2),
                f"site{site}",
            )
        )
    rows += [(200 + n, "the motto of one site", "site0") for n in range(99)]
    rows += [(300, "on 130 sites", "site0"), *make_edge_case_rows()]
    cleaned_df = remove_cross_site_lines(
        documents(spark, rows), "source", min_sites, sketch_bits
    )
    actual = cleaned_df.select("doc_id", "text", "n_removed_lines", "_key").collect()
    assert_same_rows(actual, brute_force_line_dedup(rows, min_sites))


def test_empty_input_returns_no_rows(spark):
    assert remove_cross_site_lines(documents(spark, []), "source").count() == 0
