"""Helpers for parsing event log paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from afterglow.functions.columns import ColumnOrName, to_column

# Spark keeps this suffix on an event log until the application stops.
IN_PROGRESS_SUFFIX = ".inprogress"

# A rolling log is a directory of numbered part files, plus a marker showing if it is in progress.
_ROLLING_DIR_PREFIX = "/eventlog_v2_"
_ROLLING_PART_PATTERN = _ROLLING_DIR_PREFIX + r"[^/]*/events_0*([0-9]{1,9})_[^/]*\z"
_ROLLING_DIR_FILE_PATTERN = _ROLLING_DIR_PREFIX + r"[^/]*/[^/]+\z"


def file_name(path: ColumnOrName) -> Column:
    return F.substring_index(path, "/", -1)


def parent_dir(path: ColumnOrName) -> Column:
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def in_progress(path: ColumnOrName) -> Column:
    return to_column(path).endswith(IN_PROGRESS_SUFFIX)


def path_app_id(path: ColumnOrName) -> Column:
    """Derive the application ID from the file name by stripping any in-progress suffix."""
    name = file_name(path)
    stem = F.left(name, F.length(name) - len(IN_PROGRESS_SUFFIX))
    return F.when(in_progress(path), stem).otherwise(name)


def is_under_dir(path: ColumnOrName, folder: ColumnOrName) -> Column:
    return F.startswith(path, F.concat(folder, F.lit("/")))


def folder_depth(path: ColumnOrName, root: ColumnOrName) -> Column:
    """Count the directories between ``root`` and the file; null if it is outside ``root``."""
    relative_path = F.substr(path, F.length(root) + 2)
    return F.when(is_under_dir(path, root), F.regexp_count(relative_path, F.lit("/")))


def name_time(path: ColumnOrName) -> Column:
    """Extract epoch milliseconds from a name like ``application_<13 digits>_<number>``, or null."""
    return F.regexp_extract(file_name(path), "^application_([0-9]{13})_", 1).try_cast(
        "bigint"
    )


def decode_uri_path(uri: ColumnOrName) -> Column:
    """Percent-decode a file URI, preserving plus signs because they are literal in paths."""
    uri = to_column(uri)
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def is_rolling_log_part(path: ColumnOrName) -> Column:
    """Check for a rolling log part file. The substring check lets most paths skip the regex."""
    path = to_column(path)
    return path.contains(_ROLLING_DIR_PREFIX) & path.rlike(_ROLLING_PART_PATTERN)


def part_number(path: ColumnOrName) -> Column:
    """Return the sequence number of a rolling log part, or null for any other file."""
    return F.when(
        is_rolling_log_part(path),
        F.regexp_extract(path, _ROLLING_PART_PATTERN, 1).cast("bigint"),
    )


def is_rolling_folder(folder: str) -> bool:
    return folder[folder.rfind("/") :].startswith(_ROLLING_DIR_PREFIX)


def is_in_rolling_dir(path: ColumnOrName) -> Column:
    """Check whether a file (part, status marker or other) is in a rolling log directory."""
    path = to_column(path)
    return path.contains(_ROLLING_DIR_PREFIX) & path.rlike(_ROLLING_DIR_FILE_PATTERN)


def is_log_data_file(path: ColumnOrName) -> Column:
    """Check whether a file holds event data, as a rolling log part or a single-file log."""
    return is_rolling_log_part(path) | ~is_in_rolling_dir(path)


def log_path(path: ColumnOrName) -> Column:
    """Return the parent directory for a file in a rolling log, otherwise the file's own path."""
    return F.when(is_in_rolling_dir(path), parent_dir(path)).otherwise(to_column(path))
