"""Weighted mixing of sources in fixed-size blocks of words.

Each source's documents are shuffled and packed contiguously into blocks. Each output shard samples
its per-source slot counts from a multinomial distribution. A pseudorandom permutation, reseeded
every epoch, maps a source's n-th slot to a block index, which is used to join slots to blocks.
No step collects a source into a single partition, and all randomness is hash-based, so results are
deterministic across reruns and task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import floor_div
from afterglow.llm.frames import serialize_key, join_summary, row_key, with_offsets
from afterglow.llm.words import WHITESPACE, WORD_PATTERN, split_words
from afterglow.operators.joins import skew_aware_join
from afterglow.scratch import materialize

_SHUFFLE_ROUNDS = 32


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture. The plan itself holds no text.

    ``documents`` has one row per input row: its ``row`` key, ``size`` in words, ``source_size``,
    its source's ``target`` and its global word offset ``position``. ``pieces`` has one row per
    document segment in a slot: ``shard``, ``slot``, ``epoch``, the document's ``row`` and
    ``position``, and the segment's ``first_word`` and ``n_words`` within the document.
    """

    docs: DataFrame
    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``.
        """
        sampled_counts = self.pieces.groupBy("row", "position").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(sampled_counts, ["row", "position"], "left").select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            fill_null("taken", 0).alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return the block's ``parts`` (``doc_id``, ``text``) for each ``shard`` and ``slot``."""
        ranges = F.array(F.struct("first_word", "n_words")).alias("ranges")
        segments = _join_text(
            self.docs, self.pieces, F.struct("shard", "slot", "position", ranges)
        )
        part = F.struct("use.position", "doc.doc_id", "doc.text")
        parts = F.transform(
            F.sort_array(F.collect_list(part)), lambda p: p.dropFields("position")
        )
        return segments.groupBy("use.shard", "use.slot").agg(parts.alias("parts"))

    def texts(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled words.

        A text that is sampled in full is returned unchanged.
        """
        ranges = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        epoch_ranges = self.pieces.groupBy("row", "position", "size", "epoch").agg(
            F.when(F.sum("n_words") < F.col("size"), ranges).alias("ranges")
        )
        return _join_text(self.docs, epoch_ranges, F.struct("ranges")).select("doc.*")


def _join_text(docs: DataFrame, plan: DataFrame, usage: Column) -> DataFrame:
    """Join each ``usage`` in ``plan`` to its ``doc``, slicing the text to ``ranges`` if present.

    Each text is shuffled once regardless of how often it is used, and tokenized only if sliced.
    """
    usages_by_doc = plan.groupBy(serialize_key("row").alias("key")).agg(
        F.collect_list(usage).alias("uses")
    )
    needs_slicing = F.exists("uses", lambda x: x.ranges.isNotNull())
    words_with_whitespace = F.regexp_extract_all(
        "doc.text", F.lit(f"{WORD_PATTERN}[{WHITESPACE}]*"), 0
    )
    ranges = F.col("use.ranges")
    text = F.when(ranges.isNull(), F.col("doc.text")).otherwise(_slice_text(ranges))
    return (
        docs.select(
            serialize_key(row_key("source")).alias("key"), F.struct("*").alias("doc")
        )
        .dropDuplicates(["key"])
        .join(usages_by_doc, "key")
        .withColumn("words", F.when(needs_slicing, words_with_whitespace))
        .select("doc", "words", F.explode("uses").alias("use"))
        .select(F.col("doc").withField("text", text).alias("doc"), "use")
    )


def _slice_text(ranges: Column) -> Column:
    def slice_words(segment: Column) -> Column:
        return F.slice(
            "words", (segment.first_word + 1).cast("int"), segment.n_words.cast("int")
        )

    return F.btrim(
        F.concat_ws("", F.flatten(F.transform(ranges, slice_words))), F.lit(WHITESPACE)
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``fraction`` times the words in ``docs``, using each source's ``weight``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other
    sources by weight. Each source yields exactly its target, rounded to whole words. Shards have
    ``shard_blocks`` slots, except for the last few, where sources are exhausted.

    A null ``source`` is treated as its own source, and sources without a weight are not sampled.
    Null or wordless texts have size 0 and are not sampled. Long texts can span multiple blocks.
    Duplicate rows are each counted, row IDs are not required, other columns pass through to
    :meth:`Mixture.texts`, and empty input gives empty output.
    """
    if fraction < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and epochs, blocks and shards not empty"
        )
    doc_sizes = docs.select(
        row_key("source").alias("row"),
        F.struct("source").alias("origin"),
        F.size(split_words("text")).cast("long").alias("size"),
    )
    sort_keys = ["origin", F.xxhash64(F.lit(seed), "row"), "row"]
    packed = with_offsets(
        materialize(doc_sizes, "sizes"), sort_keys, "size", "position"
    )
    source_totals = packed.groupBy("origin").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("source_size"),
        F.min("position").alias("source_start"),
    )
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        source_totals.join(weights, "origin", "left").fillna({"weight": 0}), "sources"
    )
    sources = _with_target_sizes(sources, fraction, max_epochs)
    documents = materialize(
        join_summary(packed, sources, "origin", "n_docs"), "documents"
    )
    slots = materialize(
        _assign_blocks_to_slots(sources, block_words, shard_blocks, seed), "slots"
    )
    return Mixture(
        docs, documents, _build_document_segments(documents, slots, block_words)
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by name, nulls last."""
    sources = materialize(docs.select("source").distinct(), "names")
    ranked = with_offsets(sources, [F.asc_nulls_last("source")], F.lit(1), "rank")
    weight = F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _with_target_sizes(
    sources: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` word count, computed by water-filling.

    The words per unit of weight are increased until no additional source reaches its capacity.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.greatest("weight", F.lit(0.0))
    scale = 0.0
    while True:
        is_capped = capacity <= weight * scale
        remaining_words = F.sum("source_size") * fraction - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * scale)
            )
        scale = next_scale


def _assign_blocks_to_slots(
    sources: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign each slot a source block and the number of ``words`` to take from it."""
    size = F.col("source_size")
    target_words = F.round("target").cast("long")
    blocks_per_epoch = floor_div(size + block_words - 1, block_words)
    quota = _int_div(target_words, size) * blocks_per_epoch + floor_div(
        target_words % size + block_words - 1, block_words
    )
    active_sources = sources.filter(target_words > 0).select(
        "source_start", "source_size", target_words.alias("goal"), quota.alias("quota")
    )
    slot_counts = sample_slot_counts(
        active_sources.select("source_start", "quota"), shard_blocks, seed
    )
    slot_counts = skew_aware_join(
        slot_counts, active_sources.drop("quota"), ["source_start"]
    )
    draws = _repartition_for_explode(slot_counts, "shard").withColumn(
        "draw",
        F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("count") - 1)),
    )
    epoch = _int_div(F.col("draw"), blocks_per_epoch)
    index_in_epoch = F.col("draw") % blocks_per_epoch
    # Keep a source's partial block last in every epoch so that only the final draw is truncated.
    n_full_blocks = floor_div(size, block_words)
    key = F.xxhash64(F.lit(seed), "source_start", epoch)
    block = F.when(
        index_in_epoch < n_full_blocks,
        permute_index(index_in_epoch, n_full_blocks, key),
    ).otherwise(index_in_epoch)
    remaining_in_epoch = (
        F.least(size, F.col("goal") - epoch * size) - index_in_epoch * block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(key, "draw"), "source_start", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("slot"),
        "source_start",
        epoch.alias("epoch"),
        block.alias("block"),
        F.least(remaining_in_epoch, F.lit(block_words)).alias("words"),
    )


def sample_slot_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the slot ``count`` for each ``shard`` and source.

    Each slot samples a source with probability proportional to its ``quota``, so a shard's counts
    are multinomial. Draws that exceed a quota are discarded, and any shortfall is filled in extra
    trailing shards. ``first_draw`` is the source's total slot count in earlier shards.
    """
    total_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    source_lookup = _repartition_for_explode(
        _assign_unit_offsets(quotas, "quota", shard_blocks), "page"
    ).select(
        "source_start", "quota", F.explode(F.sequence("first", "last")).alias("ticket")
    )
    slots = quotas.sparkSession.range(total_slots).select(
        floor_div("id", shard_blocks).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total_slots, 1))).alias(
            "ticket"
        ),
    )
    running_total = F.sum("count").over(
        Window.partitionBy("source_start").orderBy("shard")
    )
    first_draw = running_total - F.col("count")
    sampled_counts = materialize(
        slots.join(source_lookup, "ticket")
        .groupBy("shard", "source_start", "quota")
        .count()
        .withColumns(
            {
                "first_draw": first_draw,
                "count": F.least(running_total, "quota") - first_draw,
            }
        )
        .filter(F.col("count") > 0)
        .drop("quota"),
        "counts",
    )
    allocated = sampled_counts.groupBy("source_start").agg(
        F.sum("count").alias("served")
    )
    shortfalls = quotas.join(allocated, "source_start", "left").fillna({"served": 0})
    shortfalls = materialize(
        shortfalls.withColumn("missing", F.col("quota") - F.col("served")), "short"
    )
    trailing_counts = _assign_unit_offsets(shortfalls, "missing", shard_blocks).select(
        (F.col("page") + -(-total_slots // shard_blocks)).alias("shard"),
        "source_start",
        (F.col("last") - F.col("first") + 1).alias("count"),
        (F.col("served") + F.col("first") - F.col("offset")).alias("first_draw"),
    )
    return sampled_counts.unionByName(trailing_counts)


def _repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition to an explicit count so AQE won't coalesce small partitions before an explode."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def _assign_unit_offsets(df: DataFrame, count_col: str, page_size: int) -> DataFrame:
    """Assign each row ``count_col`` consecutive indices from its ``offset``, split by ``page``."""
    offsets = with_offsets(
        df.filter(F.col(count_col) > 0), ["source_start"], count_col, "offset"
    )
    return _split_ranges_by_page(offsets, F.col("offset"), F.col(count_col), page_size)


def _split_ranges_by_page(
    df: DataFrame, start: Column, length: Column, page_size: int
) -> DataFrame:
    """Explode each non-empty range into one row per page, with its ``first`` and ``last`` index."""
    end = start + length - 1
    page_start = F.col("page") * page_size
    pages = F.sequence(floor_div(start, page_size), floor_div(end, page_size))
    return df.withColumn("page", F.explode(pages)).withColumns(
        {
            "first": F.greatest(start, page_start),
            "last": F.least(end, page_start + page_size - 1),
        }
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``[0, size)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) > 0
        return F.when(should_swap, partner).otherwise(position)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _build_document_segments(
    documents: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    start = F.col("position") - F.col("source_start")
    segments = _split_ranges_by_page(
        documents.filter(F.col("size") > 0), start, F.col("size"), block_words
    )
    last_sampled = F.least("last", F.col("block") * block_words + F.col("words") - 1)
    return (
        segments.withColumnRenamed("page", "block")
        .join(slots, ["source_start", "block"])
        .withColumn("first_word", F.col("first") - start)
        .withColumn("n_words", last_sampled - F.col("first") + 1)
        .filter(F.col("n_words") > 0)
        .select(
            "shard", "slot", "epoch", "row", "position", "size", "first_word", "n_words"
        )
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
