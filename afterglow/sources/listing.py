"""Select the logs for a date from a file listing.

A listing has the columns ``file_path``, ``cluster_name`` and ``modification_time``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.functions import paths
from afterglow.functions.columns import ColumnOrName, fill_null
from afterglow.functions.dates import (
    DATE_FORMAT,
    validate_date,
    timestamp_to_date_str,
    is_on_date,
    format_date,
)
from afterglow.operators.joins import skew_aware_join


@dataclass(frozen=True)
class FileRules:
    """Filters for selecting log files. Patterns match anywhere in the file name."""

    skip_inprogress: bool = True
    include_pattern: str | None = None
    exclude_pattern: str | None = None
    max_depth: int | None = None

    def accepts_name(self, path: ColumnOrName) -> Column:
        is_accepted = F.lit(True)
        if self.include_pattern:
            is_accepted &= paths.file_name(path).rlike(self.include_pattern)
        if self.exclude_pattern:
            is_accepted &= ~paths.file_name(path).rlike(self.exclude_pattern)
        return is_accepted

    def accepts(self, path: ColumnOrName, root: ColumnOrName | None = None) -> Column:
        """Return whether a file passes all rules. Depth is checked only if ``root`` is given."""
        is_accepted = self.accepts_name(path)
        if self.skip_inprogress:
            is_accepted &= ~paths.in_progress(path)
        if root is not None and self.max_depth is not None:
            is_accepted &= fill_null(
                paths.folder_depth(path, root) <= self.max_depth, False
            )
        return is_accepted


FINISHED_LOGS = FileRules()
YARN_LOGS = FileRules(
    include_pattern="^application_", exclude_pattern=r"\.(tmp|swp)\z", max_depth=3
)


def build_log_listing(
    files: DataFrame, rules: FileRules, *aggregates: Column
) -> DataFrame:
    """Group ``files`` into one row per log, with its ``parts`` and any extra ``aggregates``.

    Input files and parts both have a ``path`` and a ``length``. A rolling log takes the latest
    modification time of its files and is ``in_progress`` if any of them is.
    """
    part = F.when(paths.is_log_data_file("path"), F.struct("path", "length"))
    logs = files.groupBy("cluster_name", paths.log_path("path").alias("file_path")).agg(
        F.max("modification_time").alias("modification_time"),
        F.bool_or(paths.in_progress("path")).alias("in_progress"),
        F.collect_list(part).alias("parts"),
        *aggregates,
    )
    return logs.filter("NOT in_progress") if rules.skip_inprogress else logs


def select_by_modification_day(
    listing: DataFrame, rules: FileRules = FINISHED_LOGS
) -> DataFrame:
    """Return the accepted files with their UTC modification date as ``dt``."""
    return listing.filter(rules.accepts("file_path")).withColumn(
        "dt", timestamp_to_date_str("modification_time")
    )


def select_by_filename_time(
    listing: DataFrame, day: str, rules: FileRules = FINISHED_LOGS
) -> DataFrame:
    """Return accepted files whose name has a timestamp on ``day``, adding ``name_time`` and ``dt``."""
    return (
        listing.filter(rules.accepts("file_path"))
        .withColumn("name_time", paths.name_time("file_path"))
        .filter(is_on_date("name_time", day))
        .withColumn("dt", F.lit(day))
    )


def select_by_dated_folder(
    listing: DataFrame,
    clusters: DataFrame,
    days: Sequence[str],
    rules: FileRules = FINISHED_LOGS,
) -> DataFrame:
    """Return each cluster's logs for ``days``, adding ``dt`` and ``picked_by``.

    If a cluster uses date subdirectories and the day's directory directly contains logs, select
    those ('folder'). Otherwise, select all logs under the cluster root modified that day ('mtime').
    """
    candidates = (
        skew_aware_join(
            listing, clusters.select("cluster_name", "event_log_dir"), ["cluster_name"]
        )
        .filter(paths.is_under_dir("file_path", "event_log_dir"))
        .filter(rules.accepts("file_path", "event_log_dir"))
        .withColumn("folder", paths.parent_dir("file_path"))
    )
    folder_matches = skew_aware_join(
        candidates, dated_folders(clusters, days), ["cluster_name", "folder"]
    )
    dated_candidates = candidates.withColumn(
        "dt", timestamp_to_date_str("modification_time")
    )
    mtime_matches = skew_aware_join(
        dated_candidates.filter(F.col("dt").isin(list(days))),
        folder_matches.select("cluster_name", "dt").distinct(),
        ["cluster_name", "dt"],
        "left_anti",
    )
    return (
        folder_matches.withColumn("picked_by", F.lit("folder"))
        .unionByName(mtime_matches.withColumn("picked_by", F.lit("mtime")))
        .select(*listing.columns, "dt", "picked_by")
    )


def dated_folders(clusters: DataFrame, days: Sequence[str]) -> DataFrame:
    """Return the ``folder`` for each ``dt`` and each cluster that uses date subdirectories."""
    validated_days = F.lit([validate_date(day) for day in days]).cast("array<string>")
    folder_name = format_date("dt", fill_null("date_dir_format", DATE_FORMAT))
    return (
        clusters.filter("use_date_subdir")
        .withColumn("dt", F.explode(validated_days))
        .select(
            "cluster_name",
            "dt",
            F.concat_ws("/", "event_log_dir", folder_name).alias("folder"),
        )
    )
