"""Sinks for updatable results on plain Parquet, which does not support in-place updates."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterglow import storage
from afterglow.operators.latest import latest_per_key

Transform = Callable[[DataFrame], DataFrame]

BATCHES_PER_COMPACTION = 16


class _Segment(NamedTuple):
    first_batch: int
    span: int
    folder: str

    @property
    def next_batch(self) -> int:
        return self.first_batch + self.span


class ChangeLog:
    """A log-structured table with one segment per micro-batch and rows combined by ``merge_fn``.

    A segment is a directory named after its batch range and is visible only once fully written, so
    replaying a batch is idempotent. When a bucket holds ``batches_per_compaction`` segments of
    equal span, they are compacted into one that supersedes them. Only the active bucket of each
    span is ever listed. Superseded segments written by this run are deleted once the batch that
    compacted them is committed.
    """

    def __init__(
        self,
        folder: str,
        schema: StructType,
        merge_fn: Transform,
        batches_per_compaction: int = BATCHES_PER_COMPACTION,
    ):
        self._folder = folder
        self._schema = schema
        self._fold = merge_fn
        self._batches_per_merge = batches_per_compaction
        self._written: set[_Segment] = set()

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows, which must already be merged, and return the persisted copy."""
        spark = rows.sparkSession
        segments = self._parts(spark)
        next_batch = segments[-1].next_batch if segments else 0
        if batch_id > next_batch:
            raise ValueError(f"{self._folder} lacks the batches from {next_batch} on")
        if batch_id == next_batch:
            self._remove(spark, self._written.difference(segments))
            segments.append(self._write(rows, batch_id, 1))

        span = 1
        while (batch_id + 1) % (span * self._batches_per_merge) == 0:
            span *= self._batches_per_merge
        if (
            len(
                to_compact := [
                    seg for seg in segments if seg.first_batch > batch_id - span
                ]
            )
            > 1
        ):
            self._write(
                self._fold(self._scan(spark, to_compact)),
                to_compact[0].first_batch,
                span,
            )
        return self._scan(spark, segments[-1:])

    def read(
        self, spark: SparkSession, prefilter: Transform | None = None
    ) -> DataFrame:
        """Return the merged rows. ``prefilter`` may drop unneeded groups to reduce merge cost."""
        segments = self._parts(spark)
        rows = self._scan(spark, segments)
        if len(segments) <= 1:
            return rows
        return self._fold(prefilter(rows) if prefilter else rows)

    def _shelf(self, first_batch: int, span: int) -> str:
        return (
            f"{self._folder}/{span}/{first_batch // (span * self._batches_per_merge)}"
        )

    def _write(self, rows: DataFrame, first_batch: int, span: int) -> _Segment:
        name = f"{first_batch}-{first_batch + span - 1}-{uuid.uuid4().hex[:8]}"
        segment = _Segment(
            first_batch, span, f"{self._shelf(first_batch, span)}/{name}"
        )
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(segment.folder)
        self._written.add(segment)
        return segment

    def _remove(self, spark: SparkSession, segments: set[_Segment]) -> None:
        for segment in segments:
            file_system, path = storage.resolve_hadoop_path(spark, segment.folder)
            file_system.delete(path, True)
        self._written -= segments

    def _parts(self, spark: SparkSession) -> list[_Segment]:
        """Return the fewest complete segments that cover each batch exactly once, oldest first."""
        segments, next_batch = [], 0
        spans = map(
            int, filter(str.isdigit, storage.list_directory(spark, self._folder))
        )
        for span in sorted(spans, reverse=True):
            bucket_dir = self._shelf(next_batch, span)
            candidates = [
                _Segment(int(name.partition("-")[0]), span, f"{bucket_dir}/{name}")
                for name in storage.list_directory(spark, bucket_dir)
            ]
            for segment in sorted(candidates):
                success_marker = f"{segment.folder}/_SUCCESS"
                if segment.first_batch == next_batch and storage.exists(
                    spark, success_marker
                ):
                    segments.append(segment)
                    next_batch = segment.next_batch
        return segments

    def _scan(self, spark: SparkSession, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return spark.createDataFrame([], self._schema)
        return spark.read.schema(self._schema).parquet(
            *(segment.folder for segment in segments)
        )


class ResultTable:
    """An upsert sink that exposes the most recently published row for each ``key``."""

    def __init__(self, folder: str, template_df: DataFrame, key: Sequence[str]):
        self._columns = template_df.columns
        schema = _with_batch_id(template_df, 0).schema
        self._log = ChangeLog(
            folder, schema, lambda rows: latest_per_key(rows, key, ["batch_id"])
        )

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        self._log.add(_with_batch_id(rows, batch_id), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark).select(self._columns)


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
