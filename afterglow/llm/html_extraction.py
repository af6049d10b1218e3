"""Extract the main text of web pages, removing boilerplate with a recurrent block labeller."""

from collections.abc import Iterator
from html import escape
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.llm.block_labeller import fit, label_pages
from afterglow.llm.html_blocks import Block, parse_leaf_blocks
from afterglow.llm.html_lessons import generate_synthetic_example, lesson_from_markup

# Limits on the training sample: the number of pages and the characters per page.
SAMPLE_PAGES, SAMPLE_PAGE_CHARS = 200, 100_000

_BLOCKS_PER_BATCH = 4096


def train_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    invented_pages: int = 600,
    steps: int = 300,
    seed: int = 0,
) -> np.ndarray:
    """Train the weights for :func:`extract_main_text` on a bounded sample of ``pages``.

    The sample is the ``sample_pages`` distinct ``html`` values with the lowest hashes, so it does
    not depend on partitioning or duplicate rows. If the sample has no text, the synthetic pages
    are filled with a placeholder word.
    """
    eligible = pages.select("html").filter(F.length("html") <= SAMPLE_PAGE_CHARS)
    hashed = eligible.withColumn("lot", F.xxhash64(F.lit(seed), "html"))
    lowest_hashes = hashed.select("lot").distinct().orderBy("lot").limit(sample_pages)
    sample_df = hashed.filter(
        F.col("lot") <= lowest_hashes.agg(F.max("lot")).first()[0]
    )
    sample = [
        parse_leaf_blocks(html)
        for html, _ in sorted(sample_df.dropDuplicates(["lot"]).collect())
    ]

    sample_text = b" ".join(block.text for blocks in sample for block in blocks)
    words = escape(sample_text.decode()).split() or ["text"]
    examples = [example for example in map(lesson_from_markup, sample) if example]
    examples += [
        generate_synthetic_example(words, seed * invented_pages + n)
        for n in range(invented_pages)
    ]
    return fit(examples, steps, seed)


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add a ``text`` column with the main content blocks of ``html``, one per line in page order.

    Character references are decoded, and whitespace within a block is collapsed. Scripts, styles,
    controls and hidden elements are dropped before labelling. No shuffle is needed.

    A null or empty page, or one without main content, gives an empty string. Malformed HTML is
    parsed on a best-effort basis, and long pages are not truncated. All rows, including duplicates,
    are preserved with their columns.
    """

    def extract(html: pa.Array) -> pa.Array:
        texts = [
            b"\n".join(block.text for block in compress(blocks, labels))
            for batch in _iter_page_batches(html)
            for blocks, labels in zip(batch, label_pages(weights, batch), strict=True)
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", F.arrow_udf(extract, "string").asNondeterministic()("html")
    )


def _iter_page_batches(html: pa.Array) -> Iterator[list[list[Block]]]:
    """Yield parsed pages in inference batches of about ``_BLOCKS_PER_BATCH`` blocks."""
    batch, n_blocks = [], 0
    for page in html.cast(pa.large_binary()):
        batch.append(parse_leaf_blocks((page.as_py() or b"").decode(errors="replace")))
        n_blocks += len(batch[-1])
        if n_blocks >= _BLOCKS_PER_BATCH:
            yield batch
            batch, n_blocks = [], 0
    yield batch
