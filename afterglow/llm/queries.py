"""Queries that run each operator on a full corpus table and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import fill_null
from afterglow.llm.corpus import read_corpus
from afterglow.llm.decontamination import find_contamination
from afterglow.llm.host_rules import QUALITY_METRICS, evaluate_quality_by_host
from afterglow.llm.html_extraction import extract_main_text, train_labeller
from afterglow.llm.importance_resampling import resample_by_labels
from afterglow.llm.jaccard_join import jaccard_components
from afterglow.llm.line_dedup import remove_cross_site_lines
from afterglow.llm.lm_scoring import score_documents, train_language_model
from afterglow.llm.mixing import cyclic_weights, plan_mixture
from afterglow.llm.repeated_spans import remove_repeated_spans
from afterglow.llm.sharding import assign_kd_shards
from afterglow.scratch import materialize

NUM_SHARDS = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def quality_criteria() -> list[Column]:
    """Return the predicates to apply to ``labels``, in order: high quality, then non-toxic."""
    return [F.col("quality") == 1, ~F.col("toxic").eqNullSafe(1)]


def stored_size() -> Column:
    """Return a document's size in a shard, in bytes: its text plus a separator."""
    return (fill_null(F.octet_length("text"), 0) + 1).cast("long")


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's metrics and whether it and its source pass the quality rules."""
    return evaluate_quality_by_host(
        read_corpus(spark, folder, "documents"), "source"
    ).select(
        "doc_id",
        *QUALITY_METRICS,
        (F.col("too_short") | F.col("repetitive")).alias("base_failed"),
        "kept",
        "domain",
        "host_failure_rate",
        "host_rejected",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    return jaccard_components(
        read_corpus(spark, folder, "documents"), width=3, threshold=0.9
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the lines that appear in ten or more sources."""
    docs = read_corpus(spark, folder, "documents")
    return remove_cross_site_lines(docs, "source").select(
        "doc_id", "text", "n_removed_lines"
    )


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page, removing boilerplate."""
    pages = read_corpus(spark, folder, "pages")
    extracted = extract_main_text(pages, train_labeller(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a model trained with a 20% holdout."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_corpus(spark, folder, "documents")
    docs = docs.select("doc_id", fold.eqNullSafe(1).alias("held_out"), "text")
    model = train_language_model(docs.filter(~F.col("held_out")))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_corpus(spark, folder, "documents")
    return find_contamination(docs, read_corpus(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents selected by importance resampling towards high-quality, non-toxic examples."""
    docs, labels = (
        read_corpus(spark, folder, name) for name in ("documents", "labels")
    )
    resampled = resample_by_labels(docs, labels, quality_criteria())
    quality_log_weight, non_toxic_log_weight = (
        F.col("log_weights")[i] for i in range(2)
    )
    return resampled.select(
        "doc_id",
        "kept",
        quality_log_weight.alias("quality_log_weight"),
        non_toxic_log_weight.alias("harmless_log_weight"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal statistics.

    ``n_repeated_words`` counts the words in repeated passages of fifty words or more, including
    passages below the byte threshold for removal.
    """
    docs = read_corpus(spark, folder, "documents")
    return remove_repeated_spans(docs, depth=400, word_depth=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_repeated_words",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, with sources weighted 1, 2, 3, 1, ... in name order."""
    docs = read_corpus(spark, folder, "documents")
    return plan_mixture(docs, cyclic_weights(docs)).usage()


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards and add a text checksum."""
    checksum = F.crc32(fill_null("text", "")).alias("text_crc32")
    docs = read_corpus(spark, folder, "documents")
    manifest = docs.select(
        "doc_id", stored_size().alias("size"), checksum, *SHARD_DIMENSIONS
    )
    sharded = assign_kd_shards(
        materialize(manifest, "manifest"),
        "size",
        SHARD_DIMENSIONS,
        shards=NUM_SHARDS,
        identity=("doc_id", "text_crc32"),
    )
    # Balancing by bytes does not guarantee stable assignments when a shard is added.
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
