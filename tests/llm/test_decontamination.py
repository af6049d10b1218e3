import re
from random import Random

import pytest

from afterglow.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import documents, lower, make_edge_case_rows, generate_text
from tests.support.tables import assert_same_rows, values

ITEM_SCHEMA = "item_id long, text string"


def tokens(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_overlap(text: str | None, items: list[tuple]) -> tuple:
    doc_tokens = tokens(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokens(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_tokens), 10)
        ngrams = {item_tokens[i : i + size] for i in range(len(item_tokens) - size + 1)}
        for i in range(len(doc_tokens) - size + 1) if size else ():
            if doc_tokens[i : i + size] in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(doc_tokens), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 500], ids=["one automaton", "in blocks"]
)
def test_contamination_matches_brute_force(spark, automaton_bytes):
    rng = Random(1)
    passages = [generate_text(rng, length) for length in (3, 9, 10, 11, 25, 40, 12)]
    items = [
        *enumerate(passages[:-1], 7),
        (2, passages[4]),
        (2, passages[4]),
        (None, passages[-1]),
    ]
    items += [(20, None), (21, "?!"), (22, "two-words")]
    rows = make_edge_case_rows()
    for doc_id in range(60):
        parts = [rng.choice(passages).split()[rng.randint(0, 1) :] for _ in range(2)]
        text = rng.choice([" ", ",\n", "_"]).join(
            [*parts[0], *"x" * (doc_id % 2), *parts[1]]
        )
        rows.append((doc_id, text.replace("ka", "KA") + "z" * (doc_id % 3 == 0), "s"))
    passage_words = passages[2].split()
    rows += [
        (100, " ".join(passage_words[:5]), "s"),
        (101, " ".join(passage_words[5:]), "s"),
    ]
    result_df = find_contamination(
        documents(spark, rows),
        spark.createDataFrame(items, ITEM_SCHEMA),
        max_automaton_bytes=automaton_bytes,
    )
    expected = [(doc_id, *brute_force_overlap(text, items)) for doc_id, text, _ in rows]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect(), expected
    )


def test_question_and_answer_spans_index_original_text(spark):
    # The benchmark item is synthetic.
    item = (1, "Où est la gare?", "À 2 km")
    items = spark.createDataFrame([item], ["item_id", "question", "answer"])
    text = "😀 Il dit : « Où  EST, la\ngare » -- et puis (À 2 KM)."
    docs = documents(spark, [(1, text, "s")])
    (row,) = find_contamination(docs, items, ["question", "answer"]).collect()
    assert [text[start:end] for start, end in row.char_spans] == [
        "Où  EST, la\ngare",
        "À 2 KM",
    ]


def test_drop_contaminated_preserves_clean_rows_and_handles_empty_inputs(spark):
    docs = documents(spark, make_edge_case_rows())
    items = spark.createDataFrame([(1, "One")], ITEM_SCHEMA)
    assert values(drop_contaminated(docs, items)) == values(
        docs.filter("NOT doc_id <=> 9003")
    )
    assert drop_contaminated(docs, items.limit(0)).count() == len(make_edge_case_rows())
    assert drop_contaminated(documents(spark, []), items).count() == 0
