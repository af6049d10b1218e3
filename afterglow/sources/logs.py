"""The log source protocol used for ingestion, and its table-backed implementations."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.redaction import DEFAULT_POLICY, ConfigPolicy
from afterglow.operators.joins import prune_by_keys
from afterglow.scratch import materialized
from afterglow.sources import codecs, listing
from afterglow.sources.event_fields import EventFields
from afterglow.sources.events import (
    decode,
    is_event_type,
    may_match_event_type,
    parse_lines,
)
from afterglow.sources.listing import FINISHED_LOGS, FileRules
from afterglow.sources.properties import with_allowed_properties
from afterglow.sources.tables import (
    Scope,
    Source,
    read_lines,
    read_table,
    ensure_parallelism,
)
from afterglow.tables import LOG_FILES, LOG_LINES


class ParsedLogs(NamedTuple):
    """Log ``files``, each with its ``io_error``, and their materialized ``events``."""

    files: DataFrame
    events: DataFrame


class LogSource(Protocol):
    """A source of event logs. Returned lines and events may include some from unrequested files."""

    def pick(self, scope: Scope) -> DataFrame:
        """List logs in ``scope`` with ``file_path``, ``cluster_name``, ``dt`` and read metadata."""

    def lines(self, files: DataFrame) -> DataFrame:
        """Return all readable lines of the selected files."""

    def parse(
        self,
        files: DataFrame,
        fields: EventFields,
        policy: ConfigPolicy = DEFAULT_POLICY,
    ) -> AbstractContextManager[ParsedLogs]:
        """Read the selected files in one pass, parsing event ``fields`` and capturing errors."""


@dataclass(frozen=True)
class LogTables:
    """Log source backed by the ``log_files`` and ``log_lines`` tables that a collector populates."""

    spark: SparkSession
    source: Source
    rules: FileRules = FINISHED_LOGS

    def pick(self, scope: Scope) -> DataFrame:
        files = read_table(self.spark, self.source, LOG_FILES)
        return scope.apply(listing.select_by_modification_day(files, self.rules))

    def lines(self, files: DataFrame) -> DataFrame:
        return prune_by_keys(read_lines(self.spark, self.source), files, "file_path")

    @contextmanager
    def parse(
        self,
        files: DataFrame,
        fields: EventFields,
        policy: ConfigPolicy = DEFAULT_POLICY,
    ) -> Iterator[ParsedLogs]:
        with materialize_events(
            decode(self.lines(files), fields), fields, policy
        ) as events:
            yield ParsedLogs(files, events)


@dataclass(frozen=True)
class LogArchive:
    """Log source with one row per file: ``file_path``, ``cluster_name`` and ``content``.

    The rows have no date, so all of them are assigned to the date being loaded.
    """

    archive: DataFrame
    rules: FileRules = FINISHED_LOGS

    def pick(self, scope: Scope) -> DataFrame:
        day = F.lit(require_single_day(scope)).alias("dt")
        accepted_files = self.archive.filter(self.rules.accepts("file_path"))
        return scope.apply(accepted_files.select("file_path", "cluster_name", day))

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
        rows = self._unpacked(files).filter(has_io_error | may_match_event_type(fields))
        with materialize_events(
            parse_lines(ensure_parallelism(rows), fields), fields, policy
        ) as staged:
            errors = staged.filter(has_io_error).select("file_path", "io_error")
            events = staged.filter(is_event_type(*fields)).drop("io_error")
            yield ParsedLogs(files.join(errors, "file_path", "left"), events)

    def _unpacked(self, files: DataFrame) -> DataFrame:
        return codecs.unpack(prune_by_keys(self.archive, files, "file_path"))


def materialize_events(
    parsed: DataFrame, fields: EventFields, policy: ConfigPolicy
) -> AbstractContextManager[DataFrame]:
    """Materialize parsed lines temporarily, so each table reads only the event types it needs.

    Raw lines are dropped, and config properties are filtered and redacted according to ``policy``.
    """
    redacted = with_allowed_properties(parsed.drop("line"), policy)
    requested_kind = F.when(is_event_type(*fields), F.col("kind"))
    return materialized(redacted.withColumn("kind", requested_kind), "events", "kind")


def require_single_day(scope: Scope) -> str:
    if scope.dt is None:
        raise ValueError("these logs are loaded one day at a time; name the day")
    return scope.dt
