"""File sizing and row layout within date partitions."""

import json
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.operators.latest import latest_per_key
from afterglow.tables import Table

ROWS_PER_FILE = 100_000


def file_count(rows: int, max_files: int) -> int:
    """Return the file count: one per full ``ROWS_PER_FILE`` rows, clamped to [1, ``max_files``]."""
    return max(1, min(rows // ROWS_PER_FILE, max_files))


def count_rows_per_day(rows: DataFrame) -> dict[str, int]:
    """Return the row count of each date partition."""
    return dict(rows.groupBy("dt").count().collect())


def arranged_in_files(
    rows: DataFrame,
    table: Table,
    row_counts: Mapping[str, int],
    newest_only: bool = False,
) -> DataFrame:
    """Repartition ``rows`` so that each day is written as exactly :func:`file_count` files.

    Files are assigned to tasks round-robin, because hash partitioning could send two files of the
    same day to one task and merge them. Small files share tasks, and large ones get a task each.
    Rows are distributed by key and input partition to avoid skew from duplicate keys, and sorted
    by key so that Parquet statistics enable data skipping.

    With ``newest_only``, rows with the same key are co-located in one file, so deduplicating to the
    latest row reuses the same shuffle and sort. ``row_counts`` then refers to distinct keys.
    """
    file_counts = {
        day: file_count(count, table.max_files)
        for day, count in sorted(row_counts.items())
    }
    tasks_by_size = sum(row_counts.values()) // ROWS_PER_FILE
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(sum(file_counts.values()), max(tasks_by_size, parallelism))

    def lookup_by_day(values: Iterable[int]) -> Column:
        lookup_json = json.dumps(dict(zip(file_counts, values, strict=True)))
        return F.from_json(F.lit(lookup_json), "map<string, int>")[F.col("dt")]

    hash_columns = table.key if newest_only else (*table.key, F.spark_partition_id())
    file_offset = F.pmod(F.hash(*hash_columns), lookup_by_day(file_counts.values()))
    file_id = lookup_by_day(accumulate(file_counts.values())) - file_offset
    sort_order = ["dt", *(column for column in table.key if column != "dt")]
    if not newest_only:
        return rows.repartitionById(num_tasks, file_id).sortWithinPartitions(
            *sort_order
        )
    # Also grouping by file tells Spark that duplicates are co-located, avoiding another shuffle.
    repartitioned_df = rows.withColumn("_file", file_id).repartitionById(
        num_tasks, "_file"
    )
    latest_df = latest_per_key(repartitioned_df, [*sort_order, "_file"])
    return latest_df.select(*rows.columns).sortWithinPartitions(*sort_order)
