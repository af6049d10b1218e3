"""HTML extraction tests. Pages defined here are synthetic and use layouts unseen in training."""

import html
import re

import numpy as np
import pytest

from afterglow.llm import block_labeller
from afterglow.llm.corpus import read_corpus
from afterglow.llm.html_blocks import parse_leaf_blocks
from afterglow.llm.html_extraction import extract_main_text, train_labeller
from afterglow.llm.neural import named_views, init_weight_vector
from tests.support.tables import values

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town stood in a foot of water."
SECOND_PARAGRAPH = "Engineers had warned of the old weir for years, but repairs were put off again and again."
READER_COMMENT = "I have lived here for forty years and never seen the like of it, thanks for the report."
NAV_LINKS = "".join(
    f"<li><a href='/'>{name}</a>" for name in ("Home", "World", "Sport", "Weather")
)
ARTICLE_HTML = (
    f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<h2>Causes</h2><p>{SECOND_PARAGRAPH}</p>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Courier</h1><nav><ul>{NAV_LINKS}</ul></nav></header><main><article>
        {ARTICLE_HTML}<aside><p>{READER_COMMENT}</p></aside></article><section id=comments><article><p>{READER_COMMENT}
        </article></section></main><form><label>Email</label><button>Go</button></form>
        <footer><p>{READER_COMMENT}</p></footer>""",
    "named": f"""<div class="cookie-bar">{READER_COMMENT}</div><div id=topNav><ul>{NAV_LINKS}</ul></div>
        <div class="entry-content">{ARTICLE_HTML}<div class="ad ad--wide">{READER_COMMENT}</div></div>
        <div class=commentList><div><p>{READER_COMMENT}</p></div></div><div id=sidebar><p>{READER_COMMENT}</div>""",
    "anonymous": f"""<div><ul>{NAV_LINKS}</ul></div><div>{ARTICLE_HTML}</div>
        <div><h3>Related</h3><ul>{NAV_LINKS}</ul></div><div>Copyright © All rights reserved.</div>""",
}


@pytest.fixture(scope="module")
def weights(spark, data_dir):
    return train_labeller(read_corpus(spark, data_dir / "sf0.01", "pages"))


def run_extraction(spark, weights, pages: list[str | None]) -> list[str]:
    rows = [(n, page, "extra") for n, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "n int, html string, text string")
    return [
        text for _, text in values(extract_main_text(pages_df, weights), "n", "text")
    ]


def test_parser_decodes_entities_collapses_whitespace_and_strips_scripts():
    page = """<title>No</title><script>var a = "</p>no";</script>
        <p>A&amp;B &#233;&lt;i&gt;\n\t c<b>d</b><!-- no --><br>e <a>f</a>
        <p hidden>no<p style="display: none">no</p><![if x]>1 < 2<style>no"""
    assert [block.text.decode() for block in parse_leaf_blocks(page)] == [
        "A&B é<i> cd",
        "e f",
        "1 < 2",
    ]


def test_extracts_exact_article_text_from_unseen_pages(spark, data_dir, weights):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?p>|<br>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = extract_main_text(
        read_corpus(spark, data_dir / "sf0.1", "pages"), weights
    ).collect()
    assert [
        page.page_id for page in pages if page.text != extract_article(page.html)
    ] == []


@pytest.mark.parametrize("name", LAYOUTS)
def test_extraction_generalizes_to_unseen_layouts(spark, weights, name):
    assert run_extraction(spark, weights, [LAYOUTS[name]]) == [
        f"Flood\n{FIRST_PARAGRAPH}\nCauses\n{SECOND_PARAGRAPH}"
    ]


def test_handles_empty_duplicate_deeply_nested_and_long_pages(spark, weights):
    long_page = "<article>" + "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 6000
    pages = [
        None,
        "",
        "<p> </p>",
        "<nav><a>Home</a></nav><!-- torn",
        long_page,
        long_page,
    ]
    assert (
        run_extraction(spark, weights, pages)
        == [""] * 4 + ["\n".join([FIRST_PARAGRAPH] * 6000)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([], "html string")
    assert (
        extract_main_text(
            pages, train_labeller(pages, invented_pages=5, steps=2)
        ).count()
        == 0
    )


def test_gradient_matches_finite_differences_and_context_is_bidirectional():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1])
    vector = init_weight_vector(block_labeller.WEIGHT_SHAPES, 0.2, 1).astype(float)
    inputs = rng.normal(size=(9, block_labeller.WEIGHT_SHAPES["dense"][0])) / 5
    labels = rng.random(9) < 0.5

    def logits(weights, blocks=inputs):
        named_weights = named_views(weights, block_labeller.WEIGHT_SHAPES)
        return block_labeller.forward(named_weights, blocks, lengths)[0]

    def loss(weights):
        return np.logaddexp(0, np.where(labels, -1, 1) * logits(weights)).mean()

    gradient = block_labeller.compute_gradient(vector, inputs, lengths, labels)
    for direction in rng.normal(size=(5, len(vector))):
        slope = (
            loss(vector + 1e-6 * direction) - loss(vector - 1e-6 * direction)
        ) / 2e-6
        assert gradient @ direction == pytest.approx(slope, rel=1e-4)
    changed_mask = logits(vector, inputs + (np.arange(9) == 5)[:, None]) != logits(
        vector
    )
    assert np.flatnonzero(changed_mask).tolist() == [3, 4, 5, 6, 7]
