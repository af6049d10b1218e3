"""Read event logs directly from each cluster's log directory."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow import storage
from afterglow.functions import paths
from afterglow.functions.dates import day_millis_range, millis_to_timestamp
from afterglow.functions.redaction import DEFAULT_POLICY, ConfigPolicy
from afterglow.operators.joins import union_all
from afterglow.scratch import materialize, materialize_rows
from afterglow.sources import listing
from afterglow.sources.event_fields import EventFields
from afterglow.sources.events import is_event_type, may_match_event_type, parse_lines
from afterglow.sources.files import (
    FILE_ENTRY_SCHEMA,
    list_file_entries,
    small_file_scan_conf,
    with_log_line_numbers,
    find_read_errors,
    read_parts,
)
from afterglow.sources.listing import FINISHED_LOGS, FileRules
from afterglow.sources.logs import ParsedLogs, require_single_day, materialize_events
from afterglow.sources.tables import Scope
from afterglow.tables import LOG_CLUSTERS, LOG_LINES

SCAN_MODES = ("date_subdir", "mtime", "filename")


@dataclass(frozen=True)
class Cluster:
    """A cluster's event log directory and its date subdirectory settings."""

    cluster_name: str
    event_log_dir: str
    use_date_subdir: bool = False
    date_dir_format: str | None = None

    def __post_init__(self):
        if not (self.cluster_name and self.event_log_dir):
            raise ValueError("a cluster needs a name and an event_log_dir")


@dataclass(frozen=True)
class LogFolders:
    """Log source backed by cluster log directories on any file system Spark can read.

    ``scan_mode`` controls how logs are selected for a date: by date subdirectory, falling back to
    modification time if it has no logs ('date_subdir'); by modification time only ('mtime'); or by
    the timestamp in the file name ('filename'). Empty and hidden files are included.

    Date subdirectories are listed with a scan. Other directories hold the full history, so they
    use a paginated listing, and only candidate entries for the date are materialized to a table.
    """

    spark: SparkSession
    clusters: Sequence[Cluster]
    rules: FileRules = FINISHED_LOGS
    scan_mode: str = "date_subdir"

    def __post_init__(self):
        if self.scan_mode not in SCAN_MODES:
            raise ValueError(
                f"scan_mode must be one of {SCAN_MODES}, not {self.scan_mode!r}"
            )

    def pick(self, scope: Scope) -> DataFrame:
        selected = [
            cluster
            for cluster in self.clusters
            if scope.cluster in (None, cluster.cluster_name)
        ]
        if not selected:
            raise ValueError(
                f"no log folder is configured for cluster {scope.cluster!r}"
            )
        return union_all(
            self._pick(cluster, require_single_day(scope)) for cluster in selected
        )

    def lines(self, files: DataFrame) -> DataFrame:
        rows = read_parts(_explode_parts(files)).filter("line IS NOT NULL")
        return with_log_line_numbers(rows).select(LOG_LINES.columns)

    @contextmanager
    def parse(
        self,
        files: DataFrame,
        fields: EventFields,
        policy: ConfigPolicy = DEFAULT_POLICY,
    ) -> Iterator[ParsedLogs]:
        # Null out irrelevant lines but keep their rows, which record how much was read.
        parts = _explode_parts(files)
        rows = read_parts(parts).withColumn(
            "line", F.when(may_match_event_type(fields), F.col("line"))
        )
        parsed = parse_lines(with_log_line_numbers(rows), fields)
        with ExitStack() as stack:
            with small_file_scan_conf(self.spark):
                staged = stack.enter_context(materialize_events(parsed, fields, policy))
            events = staged.filter(is_event_type(*fields)).drop(
                "path", "io_error", "bytes_read"
            )
            yield ParsedLogs(
                files.join(find_read_errors(parts, staged), "file_path", "left"), events
            )

    def _pick(self, cluster: Cluster, day: str) -> DataFrame:
        """Select logs for ``day``, trying its subdirectory first to avoid a full listing."""
        name = cluster.cluster_name
        root = storage.qualify_path(self.spark, cluster.event_log_dir)
        is_accepted = self.rules.accepts("file_path", F.lit(root))
        if self.scan_mode == "date_subdir" and cluster.use_date_subdir:
            row = (name, root, True, cluster.date_dir_format)
            cluster_df = self.spark.createDataFrame([row], LOG_CLUSTERS.ddl)
            folder = listing.dated_folders(cluster_df, [day]).collect()[0].folder
            if storage.is_directory(self.spark, folder):
                logs = self._as_logs(
                    name, list_file_entries(self.spark, folder)
                ).filter(is_accepted)
                if not logs.isEmpty():
                    return logs.withColumn("dt", F.lit(day))
        if self.scan_mode == "filename":
            return listing.select_by_filename_time(
                self._list(name, root).filter(is_accepted), day, self.rules
            )
        logs = self._list(name, root, modified=day_millis_range(day)).filter(
            is_accepted
        )
        return Scope(dt=day).apply(listing.select_by_modification_day(logs, self.rules))

    def _list(
        self, cluster_name: str, root: str, modified: range | None = None
    ) -> DataFrame:
        """Return a snapshot of the logs under ``root``, with each log's files in ``parts``."""

        def is_candidate(folder: str, modified_ms: int) -> bool:
            return (
                modified is None
                or modified_ms in modified
                or paths.is_rolling_folder(folder)
            )

        entries = storage.walk(self.spark, root, lambda folder: True, is_candidate)
        files = materialize_rows(self.spark, entries, FILE_ENTRY_SCHEMA, "files")
        return self._as_logs(cluster_name, files)

    def _as_logs(self, cluster_name: str, files: DataFrame) -> DataFrame:
        files = files.withColumns(
            {
                "cluster_name": F.lit(cluster_name),
                "modification_time": millis_to_timestamp("modified_ms"),
            }
        )
        return materialize(listing.build_log_listing(files, self.rules), "listing")


def _explode_parts(files: DataFrame) -> DataFrame:
    return files.select("file_path", F.inline("parts"))
