"""Pipeline that converts the raw documents of a corpus into training data shards.

Each stage consumes the output of the previous one. Intermediate results are materialized as
Parquet so that a lost executor never causes an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.llm.corpus import read_corpus
from afterglow.llm.decontamination import drop_contaminated
from afterglow.llm.importance_resampling import resample_by_labels
from afterglow.llm.jaccard_join import drop_near_duplicates
from afterglow.llm.mixing import cyclic_weights, plan_mixture
from afterglow.llm.queries import (
    SHARD_DIMENSIONS,
    NUM_SHARDS,
    quality_criteria,
    stored_size,
)
from afterglow.llm.sharding import assign_kd_shards
from afterglow.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents like those labelled high-quality and non-toxic; drop any with no words."""
    labels_df = read_corpus(spark, sf_dir, "labels")
    resampled_df = resample_by_labels(docs, labels_df, quality_criteria())
    return resampled_df.filter("kept").select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exactly those documents that share a 10-word n-gram with a benchmark item."""
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the mixture weights 1, 2, 3, 1, ... in name order, nulls last.

    A document appears once per epoch that samples it, up to three, with the words sampled.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed_df = plan_mixture(docs, cyclic_weights(docs)).texts()
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard``, out of 16 balanced by byte size, and a ``slot`` within it."""
    return assign_kd_shards(
        docs.select(*DOCUMENT_COLUMNS),
        stored_size(),
        SHARD_DIMENSIONS,
        shards=NUM_SHARDS,
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return sharded training documents for the corpus in ``sf_dir``, dropping extra columns."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
