"""Reports on log directories, based only on file listing metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions import paths
from afterglow.functions.dates import timestamp_to_date_str, yesterday
from afterglow.functions.numbers import MEGABYTE
from afterglow.operators.joins import skew_aware_join
from afterglow.sources import listing
from afterglow.sources.listing import FINISHED_LOGS, YARN_LOGS, FileRules
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_files, read_table
from afterglow.tables import LOG_CLUSTERS, LOG_FILES


def scan_log_directory(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    rules: FileRules = FINISHED_LOGS,
) -> DataFrame:
    """List the logs each daily load would select, by date directory or else modification time.

    If ``scope`` has no date, every date on which a file was modified is scanned.
    """
    files = read_table(spark, source, LOG_FILES)
    clusters = read_table(spark, source, LOG_CLUSTERS)
    if scope.dt:
        dates = [scope.dt]
    else:
        (dates,) = files.agg(
            F.collect_set(timestamp_to_date_str("modification_time"))
        ).first()
    selected_files = listing.select_by_dated_folder(files, clusters, dates, rules)
    return scope.apply(selected_files).select(
        "dt", "file_path", "cluster_name", "picked_by"
    )


def classify_log_files(
    spark: SparkSession, source: Source, *, rules: FileRules = YARN_LOGS
) -> DataFrame:
    """Extract the application ID from each file's path and check the file against ``rules``."""
    files = read_table(spark, source, LOG_FILES)
    clusters = read_table(spark, source, LOG_CLUSTERS)
    return skew_aware_join(files, clusters, ["cluster_name"], "left").select(
        "file_path",
        paths.file_name("file_path").alias("file_name"),
        paths.path_app_id("file_path").alias("path_app_id"),
        paths.in_progress("file_path").alias("in_progress"),
        rules.accepts_name("file_path").alias("name_accepted"),
        paths.folder_depth("file_path", "event_log_dir").alias("folder_depth"),
        rules.accepts("file_path", "event_log_dir").alias("selected"),
    )


def log_file_size_groups(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    large_above_mb: int = 50,
) -> DataFrame:
    """Summarize large and small file counts and bytes per cluster and day, for load sizing."""
    size_class = F.when(F.col("length") > large_above_mb * MEGABYTE, "large").otherwise(
        "small"
    )
    return (
        read_files(spark, source, scope)
        .groupBy("cluster_name", "dt", size_class.alias("size_class"))
        .agg(
            F.count("*").alias("file_count"),
            F.sum("length").alias("total_bytes"),
            F.max("length").alias("max_bytes"),
        )
    )


def select_files_by_name_date(
    spark: SparkSession, source: Source, *, target_date: str | None = None
) -> DataFrame:
    """Select logs whose filename timestamp falls on ``target_date`` (default: yesterday).

    ``same_day`` indicates whether the file was also last modified on that date.
    """
    target_date = target_date or yesterday()
    modified_date = timestamp_to_date_str("modification_time")
    return listing.select_by_filename_time(
        read_table(spark, source, LOG_FILES), target_date
    ).select(
        "file_path",
        "cluster_name",
        "name_time",
        modified_date.alias("modified_day"),
        (modified_date == target_date).alias("same_day"),
    )
