"""Join helpers for skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A hash table with this many 8-byte keys uses tens of megabytes on each executor.
MAX_BROADCAST_KEYS = 1_000_000


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise
    splits skewed partitions of ``df``. Splitting requires that both shuffles be used only by the
    join, which an adjacent aggregation on the same keys prevents. Adding a hash of the keys to the
    join condition forces dedicated shuffles, and lets the sort compare integers instead of long,
    similar paths.
    """
    key_hash = F.xxhash64(*keys)
    left_df = df.withColumn("_key_hash", key_hash)
    right_df = lookup_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, ["_key_hash", *keys], how).drop("_key_hash")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Inner join without sorting ``df``, spreading each key's rows across partitions by ``salt``.

    :func:`skew_aware_join` only splits a key once it reaches hundreds of compressed megabytes. This
    join replicates a key's ``lookup_df`` rows for each salt value, and a task holds only those rows
    in memory. ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    salted_df = df.withColumn("_slice", F.xxhash64(salt))
    replicated_df = skew_aware_join(
        salted_df.select(*keys, "_slice").distinct(), lookup_df, keys
    )
    return salted_df.join(replicated_df.hint("shuffle_hash"), [*keys, "_slice"]).drop(
        "_slice"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key_count: int, *keys: str
) -> DataFrame:
    """Drop rows whose ``keys`` are not in ``keys_df``, using a broadcast semi join (no shuffle).

    This is only an optimization and must be followed by an exact join: nothing is dropped if there
    are too many keys to broadcast. ``key_count`` is an upper bound on the row count of ``keys_df``.
    """
    if key_count > MAX_BROADCAST_KEYS:
        return df
    key_hash = F.xxhash64(*keys)
    hashes_df = F.broadcast(keys_df.select(key_hash.alias("_wanted")))
    return df.join(hashes_df, key_hash == F.col("_wanted"), "left_semi")


def prune_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Count ``keys_df`` and apply :func:`prefilter_by_keys`; an exact join must still follow.

    Also adds a min/max range predicate on the first key, which lets the scan skip whole files.
    """
    first_key = F.col(keys[0])
    key_count, min_key, max_key = keys_df.agg(
        F.count("*"), F.min(first_key), F.max(first_key)
    ).first()
    return prefilter_by_keys(
        df.filter(first_key.between(min_key, max_key)), keys_df, key_count, *keys
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating the result by key can replace an outer join with a single shuffle, and allows
    map-side aggregation of hot keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
