from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from afterglow.llm import frames
from afterglow.llm.components import merge_components
from afterglow.llm.words import find_words, hash_words, iter_text_chunks, lowered
from tests.llm.corpora import lower, words
from tests.support.tables import values


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé語 \t\n\x00\x1f", max_size=40)),
    st.integers(1, 60),
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, chunk_bytes):
    hashes_per_text = []
    for chunk in map(
        lowered, iter_text_chunks(pa.array(texts, pa.string()), chunk_bytes)
    ):
        word_spans = find_words(chunk)
        hashes = hash_words(chunk, word_spans).tolist()
        hashes_per_text += [
            hashes[start:end] for start, end in pairwise(word_spans.bounds)
        ]
    pairs = {
        pair
        for text, text_hashes in zip(texts, hashes_per_text, strict=True)
        for pair in zip(words(lower(text)), text_hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_offsets_accumulate_across_partitions_and_ties(spark):
    df = spark.range(500).select(F.least("id", F.lit(99)).alias("amount"))
    offsets_df = frames.with_offsets(df, ["amount"], "amount", "offset")
    assert values(offsets_df, "offset") == [
        0,
        *accumulate(min(n, 99) for n in range(499)),
    ]


def test_join_summary_handles_hot_and_regular_keys(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_HOT_KEYS", 3)
    df = spark.range(30).select(F.least("id", F.lit(9)).alias("key"))
    joined_df = frames.join_summary(df, df.groupBy("key").count(), "key", "count")
    assert values(joined_df) == [(key, 1) for key in range(9)] + [(9, 21)] * 21


def test_checkpointed_limits_arrow_batch_size_and_restores_session_conf(spark):
    @frames.checkpointed
    def measure_batch_sizes(df):
        batch_bytes_udf = F.arrow_udf(
            lambda texts: pa.repeat(texts.nbytes, len(texts)), "long"
        )
        return df.select(batch_bytes_udf("text").alias("bytes"))

    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts_df = spark.range(100, 400, numPartitions=1).selectExpr(
        "repeat(id, 20000) AS text"
    )
    sizes = values(measure_batch_sizes(texts_df), "bytes")
    assert len(sizes) == 300 and max(sizes) < 3 << 20
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_shuffled_chain_merges_into_one_component(spark):
    chain = Random(1).sample(range(1, 60), 59)
    edges_df = spark.createDataFrame(list(pairwise(chain)), "left long, right long")
    merged_df = merge_components(
        spark.range(61).withColumn("component", F.col("id")), edges_df
    )
    assert values(merged_df, "component") == [0, *[1] * 59, 60]
