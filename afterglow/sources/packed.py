"""Read logs from a table in Spark's native format: single or rolling, plain or block-compressed."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.functions import paths
from afterglow.functions.columns import any_of
from afterglow.functions.redaction import DEFAULT_POLICY, ConfigPolicy
from afterglow.operators.joins import prune_by_keys
from afterglow.scratch import materialize
from afterglow.sources import codecs, listing
from afterglow.sources.event_fields import EventFields
from afterglow.sources.events import is_event_type, may_match_event_type, parse_lines
from afterglow.sources.files import with_log_line_numbers
from afterglow.sources.listing import FINISHED_LOGS, FileRules
from afterglow.sources.logs import ParsedLogs, materialize_events
from afterglow.sources.tables import Scope, ensure_parallelism
from afterglow.tables import LOG_LINES

# Leading magic bytes for each of Spark's event log codecs, keyed by file extension.
CODEC_MAGIC_BYTES = {
    ".lz4": codecs.LZ4_MAGIC,
    ".snappy": codecs.SNAPPY_MAGIC,
    ".zstd": b"\x28\xb5\x2f\xfd",
}


@dataclass(frozen=True)
class PackedLogs:
    """Log source with rows of ``file_path``, ``cluster_name``, ``modification_time`` and ``content``.

    A log's ``io_error`` starts with the first error that applies: 'incomplete' if a rolling log's
    n parts are not numbered 1 to n, 'wrong_format' if a part's magic bytes do not match its
    extension, or 'damaged' if a part cannot be fully decompressed. Each part is decompressed in
    the task that reads it, so a large log's parts are never shuffled into a single task.
    """

    packed: DataFrame
    rules: FileRules = FINISHED_LOGS

    def pick(self, scope: Scope) -> DataFrame:
        path = F.col("file_path")
        content = F.col("content")
        codec_mismatch = any_of(
            path.endswith(extension) & ~F.startswith(content, F.lit(magic_bytes))
            for extension, magic_bytes in CODEC_MAGIC_BYTES.items()
        )
        files = self.packed.select(
            path.alias("path"),
            "cluster_name",
            "modification_time",
            F.length(content).alias("length"),
            (
                paths.is_log_data_file(path) & (F.length(content) > 0) & codec_mismatch
            ).alias("misnamed"),
        )
        part_numbers = F.sort_array(F.transform("parts.path", paths.part_number))
        is_rolling = (F.size("parts") == 0) | paths.is_rolling_log_part(
            F.get("parts.path", 0)
        )
        validation_error = F.when(
            is_rolling & (part_numbers != F.sequence(F.lit(1), F.size("parts"))),
            "incomplete: the parts are not numbered from 1 on without gaps and doubles",
        ).otherwise(F.concat(F.lit("wrong_format: "), "misnamed"))
        first_mismatch = F.min(
            F.when(F.col("misnamed"), paths.file_name("path"))
        ).alias("misnamed")
        logs = listing.build_log_listing(files, self.rules, first_mismatch).withColumn(
            "fault", validation_error
        )
        return materialize(
            scope.apply(listing.select_by_modification_day(logs, self.rules)), "listing"
        )

    def lines(self, files: DataFrame) -> DataFrame:
        return (
            self._unpacked(files).filter("line IS NOT NULL").select(LOG_LINES.columns)
        )

    @contextmanager
    def parse(
        self,
        files: DataFrame,
        fields: EventFields,
        policy: ConfigPolicy = DEFAULT_POLICY,
    ) -> Iterator[ParsedLogs]:
        has_io_error = F.isnotnull("io_error")
        rows = self._unpacked(files.filter("fault IS NULL")).filter(
            has_io_error | may_match_event_type(fields)
        )
        with materialize_events(
            parse_lines(ensure_parallelism(rows), fields), fields, policy
        ) as staged:
            error_message = F.concat_ws(
                ": ", F.lit("damaged"), paths.file_name("path"), "io_error"
            )
            errors = (
                staged.filter(has_io_error)
                .groupBy(paths.log_path("path").alias("file_path"))
                .agg(F.min(error_message).alias("damage"))
            )
            file_results = files.join(errors, "file_path", "left")
            file_results = file_results.withColumn(
                "io_error", F.coalesce("fault", "damage")
            )
            events = staged.filter(is_event_type(*fields)).drop("path", "io_error")
            yield ParsedLogs(file_results.drop("fault", "damage"), events)

    def _unpacked(self, files: DataFrame) -> DataFrame:
        parts = self.packed.filter(paths.is_log_data_file("file_path")).select(
            F.col("file_path").alias("path"),
            paths.log_path("file_path").alias("file_path"),
            "content",
        )
        return with_log_line_numbers(
            codecs.unpack(prune_by_keys(parts, files, "file_path"), "path")
        )
