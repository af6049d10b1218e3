"""Read the library's tables from a directory or a warehouse."""

from dataclasses import dataclass
from os import PathLike
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow import storage
from afterglow.functions.dates import (
    validate_date,
    timestamp_to_date_str,
    subtract_days,
)
from afterglow.operators.joins import skew_aware_join, prune_by_keys
from afterglow.tables import LOG_FILES, LOG_LINES, Table


class TableReader(Protocol):
    def has(self, table: Table) -> bool: ...

    def read(self, table: Table) -> DataFrame: ...


# A warehouse, or a directory where each table is a Parquet file or directory ``<name>.parquet``.
Source = str | PathLike | TableReader


@dataclass(frozen=True)
class Scope:
    """Date and cluster filters for the data a job reads. Unset fields apply no filter."""

    dt: str | None = None
    since: str | None = None
    cluster: str | None = None
    until: str | None = None

    def __post_init__(self):
        for day in (self.dt, self.since, self.until):
            if day is not None:
                validate_date(day)
        if self.cluster == "":
            raise ValueError("a cluster's name cannot be empty")

    def conditions(self) -> list[Column]:
        conditions = []
        if self.dt:
            conditions.append(F.col("dt") == self.dt)
        if self.since:
            conditions.append(F.col("dt") >= self.since)
        if self.until:
            conditions.append(F.col("dt") <= self.until)
        if self.cluster:
            conditions.append(F.col("cluster_name") == self.cluster)
        return conditions

    def apply(self, df: DataFrame) -> DataFrame:
        for condition in self.conditions():
            df = df.filter(condition)
        return df

    def with_history(self, days: int | None = None) -> "Scope":
        """Return this scope extended by a lookback of ``days`` for historical comparison.

        The default covers all dates, including later ones, because a long run that started
        earlier may be stored under a later date.
        """
        if days is None:
            return Scope(cluster=self.cluster)
        first_day = self.dt or self.since
        since = first_day and subtract_days(first_day, days)
        return Scope(since=since, until=self.dt or self.until, cluster=self.cluster)


FULL_SCOPE = Scope()


def read_table(
    spark: SparkSession, source: Source, table: Table, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Read ``table`` filtered by ``scope``, pruning partitions if the table is partitioned."""
    if isinstance(source, str | PathLike):
        return scope.apply(
            spark.read.schema(table.ddl).parquet(table_path(source, table))
        )
    return scope.apply(source.read(table))


def has_table(spark: SparkSession, source: Source, table: Table) -> bool:
    if isinstance(source, str | PathLike):
        return storage.exists(spark, table_path(source, table))
    return source.has(table)


def read_files(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Read the file listing for ``scope``, using each file's modification date as ``dt``."""
    files = read_table(spark, source, LOG_FILES)
    return scope.apply(
        files.withColumn("dt", timestamp_to_date_str("modification_time"))
    )


def read_lines(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Read the lines of the files in ``scope``, filtering out other lines before parsing."""
    lines = read_table(spark, source, LOG_LINES)
    if scope == FULL_SCOPE:
        return ensure_parallelism(lines)
    files = read_files(spark, source, scope).select("file_path")
    pruned_lines = prune_by_keys(ensure_parallelism(lines), files, "file_path")
    return skew_aware_join(pruned_lines, files, ["file_path"], "left_semi")


def ensure_parallelism(lines: DataFrame) -> DataFrame:
    """Repartition newly read ``lines`` to one partition per core if there are far fewer splits.

    Logs compress so well that one small split can take seconds of JSON parsing. Large inputs
    already have enough splits and are not shuffled.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() * 2 < cores:
        return lines.repartition(cores, *LOG_LINES.key)
    return lines


def read_stream(
    spark: SparkSession,
    folder: str | PathLike,
    table: Table,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``table`` as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, table)
    # The file source requires a directory or a glob, so pass a single-file table as a glob.
    return reader.parquet(
        path if storage.is_directory(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )


def table_path(folder: str | PathLike, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"
