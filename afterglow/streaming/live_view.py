"""Incremental view maintenance for results that require chained aggregations.

Without a watermark Spark supports only one aggregation on a stream. Results such as "failed jobs
per application" need two, so each micro-batch is pre-aggregated into facts, the facts are
persisted, and the result is recomputed for only the groups that the batch affected.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from afterglow.operators.joins import skew_aware_join, prune_by_keys
from afterglow.streaming.running import StreamRun
from afterglow.streaming.sinks import ChangeLog, ResultTable, Transform


@dataclass(frozen=True)
class IncrementalView:
    """An incrementally maintained view with one row per ``group``, defined by three transforms.

    ``extract`` converts input rows into facts. ``merge`` partially aggregates facts without
    changing their schema, and its result must not depend on batch boundaries. ``summarize``
    computes each group's final row from all its facts. The first column of ``group`` should
    increase over time, like a date or a log path.
    """

    group: tuple[str, ...]
    extract: Transform
    merge: Transform
    summarize: Transform

    def maintain(self, stream_df: DataFrame, run: StreamRun) -> DataFrame:
        """Update the view in the run's directory from ``stream_df`` and return its contents."""
        incoming_df = self.extract(stream_df)
        empty_df = run.spark.createDataFrame([], incoming_df.schema)
        fact_log = ChangeLog(f"{run.folder}/facts", incoming_df.schema, self.merge)
        results = ResultTable(
            f"{run.folder}/results", self.summarize(empty_df), self.group
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = fact_log.add(self.merge(batch_df), batch_id)
            facts_df = fact_log.read(
                batch_df.sparkSession, lambda df: self._touched(df, new_df)
            )
            results.publish(self.summarize(facts_df), batch_id)

        run.complete(incoming_df.writeStream.foreachBatch(process_batch))
        return results.read(run.spark)

    def _touched(self, facts_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Filter ``facts_df`` to the groups present in ``new_df``."""
        keys_df = new_df.select(*self.group).distinct()
        return skew_aware_join(
            prune_by_keys(facts_df, keys_df, *self.group),
            keys_df,
            self.group,
            "left_semi",
        )
