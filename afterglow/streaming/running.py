"""Helpers for starting a streaming query and awaiting its termination."""

from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from afterglow import scratch, storage
from afterglow.sources.tables import read_stream
from afterglow.tables import Table


@dataclass(frozen=True)
class TriggerOptions:
    """Maximum files per micro-batch and the trigger interval, such as '1 minute'.

    Without an ``interval`` the stream stops after processing all available data.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerOptions()


class StreamRun:
    """One run of a streaming job, with its checkpoint and tables stored under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str | PathLike | None,
        pace: TriggerOptions,
    ):
        self.spark = spark
        self.pace = pace
        run_dir = state_dir or scratch.new_scratch_path(spark, "stream")
        self.folder = storage.qualify_path(spark, str(run_dir))

    def read(self, source: str | PathLike, table: Table) -> DataFrame:
        return read_stream(self.spark, source, table, self.pace.files_per_batch)

    def complete(self, writer: DataStreamWriter) -> None:
        """Start ``writer`` from the checkpoint and block until the query terminates."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).trigger(**trigger)
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
