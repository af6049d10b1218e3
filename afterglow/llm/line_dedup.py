"""Remove boilerplate lines that appear on many sites, such as consent notices and licence texts.

Boilerplate is identified by distinct site count, not total frequency: a line that one site repeats
on every page is kept. Sites are counted with one HyperLogLog sketch per line, which has a bounded
size and is merged before the shuffle. Only lines estimated near the threshold are counted exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName
from afterglow.llm.frames import checkpointed, row_key, join_document_results
from afterglow.llm.words import WHITESPACE
from afterglow.operators.joins import skew_aware_join
from afterglow.scratch import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_STD_ERRORS = 6


def remove_cross_site_lines(
    docs: DataFrame, site: ColumnOrName, min_sites: int = 10, sketch_bits: int = 12
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and add ``n_removed_lines``.

    Text is split on line feeds, and lines are compared by a 64-bit hash after trimming whitespace.
    Each sketch has ``2 ** sketch_bits`` registers. The ``min_sites`` threshold is inclusive.

    All rows and columns are preserved. Blank lines are kept, a null text stays null, and a text
    with all lines removed becomes empty. Long texts are not truncated. Null sites count as one
    site, and duplicate rows do not affect the count. Ids may be null, and empty input gives empty
    output.
    """

    def remove_lines(positions: Column) -> Column:
        indexed_lines = F.transform(
            F.split("text", "\n"), lambda line, pos: F.struct(pos, line)
        )
        # map_zip_with matches keys by hash; scanning ``positions`` per line would be quadratic.
        masked_lines = F.map_zip_with(
            F.map_from_entries(indexed_lines),
            F.map_from_arrays(positions, positions),
            lambda _, line, removed_pos: F.when(removed_pos.isNull(), line),
        )
        ordered_lines = F.sort_array(F.map_entries(masked_lines))["value"]
        cleaned_text = F.when(positions.isNotNull(), F.concat_ws("\n", ordered_lines))
        n_removed = F.coalesce(F.array_size(positions), F.lit(0)).cast("long")
        return F.struct(
            F.coalesce(cleaned_text, "text").alias("text"),
            n_removed.alias("n_removed_lines"),
        )

    return join_document_results(
        docs, _lines_to_remove(docs, site, min_sites, sketch_bits), remove_lines
    )


def find_cross_site_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` in ``occurrences`` with at least ``min_sites`` distinct sites."""
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    approx_site_count = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line").agg(approx_site_count.alias("sites"))
    candidates = materialize(
        estimates.filter(F.col("sites") >= min_sites - margin), "estimates"
    )
    is_above_margin = F.col("sites") > min_sites + margin
    confirmed = (
        skew_aware_join(
            occurrences, candidates.filter(~is_above_margin), ["line"], "left_semi"
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return candidates.filter(is_above_margin).unionByName(confirmed).select("line")


@checkpointed
def _lines_to_remove(
    docs: DataFrame, site: ColumnOrName, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the boilerplate line positions in each affected document, without shuffling text."""

    def hash_line(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(WHITESPACE))
        return F.when(trimmed != "", F.xxhash64(trimmed))

    hashed_docs = docs.select(
        row_key().alias("row"),
        F.xxhash64(site).alias("site"),
        F.transform(F.split("text", "\n"), hash_line).alias("lines"),
    )
    occurrences = (
        materialize(hashed_docs, "lines")
        .select("row", "site", F.posexplode("lines").alias("place", "line"))
        .filter(F.isnotnull("line"))
    )
    boilerplate = find_cross_site_lines(
        occurrences.select("line", "site"), min_sites, sketch_bits
    )
    lines_to_remove = skew_aware_join(occurrences, boilerplate, ["line"], "left_semi")
    return lines_to_remove.groupBy("row").agg(F.collect_set("place"))
