"""Document quality rules based on text metrics and the failure rate of each document's host.

Raw failure rates are unreliable for hosts with few documents. Each host's rate is therefore shrunk
towards the mean across hosts, using a beta prior fitted to the between-host variance.
Everything here runs as built-in SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.functions.columns import (
    ColumnOrName,
    alias_columns,
    any_of,
    fill_null,
    to_column,
)
from afterglow.llm.frames import join_summary
from afterglow.llm.words import WORD_PATTERN, split_words
from afterglow.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Minimum and maximum effective sample size of the prior, in documents.
PRIOR_STRENGTH_BOUNDS = (1.0, 1000.0)
# When fitting the prior, a host with this many documents gets half the weight of a very large one.
_HALF_WEIGHT_DOCS = 10


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds. Percentages are relative to the word count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 50
    max_dup_line_percent: int = 20
    mean_word_chars: tuple[int, int] = (2, 20)

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the metric columns."""
        n_words, (min_chars, max_chars) = F.col("n_words"), self.mean_word_chars
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "many_symbols": 100 * F.col("n_symbols")
            > self.max_symbol_percent * n_words,
            "many_dup_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * n_words,
            "odd_words": ~F.col("word_chars").between(
                min_chars * n_words, max_chars * n_words
            ),
        }


def evaluate_quality_by_host(
    docs: DataFrame,
    host: ColumnOrName,
    rules: QualityRules = QualityRules(),
    min_pass_ratio: float = 0.5,
) -> DataFrame:
    """Evaluate the quality of each row of ``docs``. ``host`` is a URL, host name or other label.

    The result has ``doc_id``, ``domain``, the ``QUALITY_METRICS``, a flag for each rule,
    ``host_failure_rate``, ``host_rejected`` and ``kept``. A host is rejected if its smoothed pass
    rate is below ``min_pass_ratio`` times the prior mean pass rate. A document is kept if it passes
    every rule and its host is not rejected.

    Null or empty text scores 0 on every metric and is too short; long text is never truncated.
    Rows without a host are grouped as one host. Duplicate rows and rows without an id are counted
    and evaluated like any other. Other columns are ignored, and empty input gives empty output.
    """
    metrics_df = materialize(
        measure(docs, host).withColumns(rules.failures()), "measures"
    )
    host_stats = score_hosts(metrics_df, list(rules.failures()), min_pass_ratio)
    join_key = F.struct("domain").alias("host")
    host_summary = host_stats.select(
        join_key, "n_docs", "host_failure_rate", "host_rejected"
    )
    failed = any_of(map(F.col, [*rules.failures(), "host_rejected"]))
    joined = join_summary(
        metrics_df.select("*", join_key), host_summary, "host", "n_docs"
    )
    return joined.withColumn("kept", ~failed).drop("host", "n_docs")


def extract_domain(url: ColumnOrName) -> Column:
    """Extract a URL's lower-cased host without ``www.`` or ``m.``; treat a plain label as a host."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.|m\.)?([^/:?#]*)"
    return F.regexp_extract(F.lower(to_column(url).cast("string")), pattern, 1)


def measure(docs: DataFrame, host: ColumnOrName) -> DataFrame:
    """Return each document's ``doc_id``, ``domain`` and ``QUALITY_METRICS``, without a shuffle."""
    text = fill_null("text", "")
    tokenized = docs.select(
        "doc_id",
        extract_domain(host).alias("domain"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeats")),
    }
    return (
        tokenized.withColumn("windows", _sorted_ngrams(F.col("words")))
        .withColumn("repeats", _repeated_ngram_starts(F.col("windows")))
        .select(
            "doc_id",
            "domain",
            *alias_columns({n: m.cast("long") for n, m in metrics.items()}),
        )
    )


def _sorted_ngrams(words: Column) -> Column:
    """Return ``REPEAT_WINDOW``-word n-grams and their starts, sorted so duplicates are adjacent."""

    def build_ngram(word: Column, start: Column) -> Column:
        phrase = F.concat_ws(
            " ", word, *(words[start + step] for step in range(1, REPEAT_WINDOW))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    n_ngrams = F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    return F.sort_array(F.transform(F.slice(words, 1, n_ngrams), build_ngram))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    def has_duplicate(ngram: Column, index: Column) -> Column:
        return any_of(
            F.get(ngrams, index + step).phrase == ngram.phrase for step in (-1, 1)
        )

    return F.sort_array(F.filter(ngrams, has_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""

    def count_non_overlapping(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_non_overlapping), F.lit(0), lambda acc, x: acc + x
    )


def score_hosts(
    metrics_df: DataFrame, rules: list[str], min_pass_ratio: float
) -> DataFrame:
    """Return document and failure counts, smoothed failure rate and rejection flag per domain."""
    failures = {f"n_{rule}": F.count_if(rule) for rule in rules}
    failures["n_failed"] = F.count_if(any_of(map(F.col, rules)))
    counts = metrics_df.groupBy("domain").agg(
        F.count("*").alias("n_docs"), *alias_columns(failures)
    )
    host_stats = materialize(counts, "hosts")
    mean, strength = fit_beta_prior(host_stats)
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return host_stats.withColumns(
        {
            "host_failure_rate": rate,
            "host_rejected": 1 - rate < min_pass_ratio * (1 - mean),
        }
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha plus beta) of the beta prior on host failure rates.

    Uses Kleinman's weighted method of moments (1973): any variance in the observed rates that
    binomial sampling does not explain is attributed to the true rates.
    """
    n = F.col("n_docs")
    rate = F.col("n_failed") / n
    weight = n / (n + _HALF_WEIGHT_DOCS)
    terms = (
        weight,
        weight * weight,
        weight / n,
        weight * weight / n,
        weight * rate,
        weight * rate * rate,
    )
    sum_w, sum_w2, sum_w_over_n, sum_w2_over_n, sum_wr, sum_wr2 = host_stats.agg(
        *map(F.sum, terms)
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not sum_w:
        return 0.0, max_strength
    mean = sum_wr / sum_w
    binomial_ss = mean * (1 - mean) * (sum_w_over_n - sum_w2_over_n / sum_w)
    max_ss = mean * (1 - mean) * (sum_w - sum_w2 / sum_w)
    observed_ss = sum_wr2 - sum_w * mean * mean
    if observed_ss <= binomial_ss:
        return mean, max_strength
    return mean, min(
        max((max_ss - observed_ss) / (observed_ss - binomial_ss), min_strength),
        max_strength,
    )
