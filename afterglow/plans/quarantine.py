"""Quarantine of unreadable logs for later inspection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import exceeds_fraction
from afterglow.operators.joins import skew_aware_join
from afterglow.sources.logs import LogTables
from afterglow.sources.tables import FULL_SCOPE, Scope, Source
from afterglow.tables import DAY_KEY, FILE_KEY, QUARANTINED_FILES, QUARANTINED_LINES
from afterglow.warehouse.catalog import Warehouse
from afterglow.warehouse.ledger import error_message


@dataclass(frozen=True)
class FailureLimits:
    """Thresholds for unreadable logs per cluster and day.

    Exceeding ``max_failure_rate`` fails a load. The quarantine report also flags days that exceed
    ``max_failed_files``.
    """

    max_failure_rate: float = 0.1
    max_failed_files: int = 1000

    def __post_init__(self):
        if not 0 <= self.max_failure_rate <= 1 or self.max_failed_files < 0:
            raise ValueError(
                "max_failure_rate must lie in 0..1 and max_failed_files be at least 0"
            )

    def rate_exceeded(self, failed_col: str, total_col: str) -> Column:
        return exceeds_fraction(failed_col, total_col, self.max_failure_rate)

    def exceeded(self, failed_col: str, total_col: str) -> Column:
        return (F.col(failed_col) > self.max_failed_files) | self.rate_exceeded(
            failed_col, total_col
        )


DEFAULT_FAILURE_THRESHOLDS = FailureLimits()


def write_to_quarantine(
    failed_files: DataFrame, lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Save the readable lines of ``failed_files``, then record and return each file's error.

    The lines are copied to the quarantine table's directory; the source logs are not moved. Raw log
    text may contain secrets, so that directory needs the same access controls as the logs.
    """
    recovered_lines = skew_aware_join(
        lines, failed_files.select(*FILE_KEY), ["file_path"]
    )
    saved_lines = warehouse.upsert(QUARANTINED_LINES, recovered_lines, FILE_KEY)
    error_details = failed_files.join(
        saved_lines.groupBy("file_path").count(), "file_path", "left"
    ).select(
        *FILE_KEY,
        error_message().alias("error_msg"),
        fill_null("count", 0).alias("saved_lines"),
    )
    return warehouse.upsert(QUARANTINED_FILES, error_details)


def quarantine_failed_files(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
    limits: FailureLimits = DEFAULT_FAILURE_THRESHOLDS,
) -> DataFrame:
    """Quarantine unreadable logs, and flag those whose day exceeds the failure thresholds."""
    logs = LogTables(spark, source)
    files = logs.pick(scope)
    failed_files = files.filter("io_error IS NOT NULL")
    error_details = write_to_quarantine(
        failed_files, logs.lines(failed_files), warehouse or Warehouse.temporary(spark)
    )
    daily_counts = files.groupBy(*DAY_KEY).agg(
        F.count("*").alias("day_files"), F.count("io_error").alias("day_failed_files")
    )
    return skew_aware_join(error_details, daily_counts, DAY_KEY).select(
        "file_path",
        "cluster_name",
        "dt",
        "error_msg",
        "saved_lines",
        "day_files",
        "day_failed_files",
        limits.exceeded("day_failed_files", "day_files").alias("over_limit"),
    )
