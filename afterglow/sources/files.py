"""Read the part files of listed logs and detect incomplete reads.

A log is a single file or, for rolling logs, a directory of numbered files. In both cases each file
is a part, represented by a row with the log's ``file_path`` and the file's ``path`` and ``length``.
Every file is read by its listed path through the session's Hadoop file systems, regardless of file
size or count.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from afterglow import storage
from afterglow.functions import paths
from afterglow.functions.columns import fill_null
from afterglow.operators.joins import union_all
from afterglow.scratch import materialize, materialize_rows
from afterglow.session import configured
from afterglow.sources import codecs

FILE_ENTRY_SCHEMA = "path string, length bigint, modified_ms bigint"

_BYTE_ORDER_MARK_BYTES = 3
_RAW_LINE_SCHEMA = (
    "path string, line_no bigint, line string, io_error string, bytes_read bigint"
)
_PLAIN, _ROLLED = "plain", "rolled"
_LISTING_TASKS_PER_CORE = 2


def small_file_scan_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes scans planned or run within it for small files.

    By default Spark launches one listing task per input path and packs only 32 small files into a
    read task. Setting up a task that parses events takes longer than parsing a thousand small logs.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
        "spark.sql.files.openCostInBytes": "32k",
    }
    return configured(spark, settings)


def list_file_entries(spark: SparkSession, directory: str) -> DataFrame:
    """List entries directly in ``directory`` or in its rolling logs as ``FILE_ENTRY_SCHEMA`` rows.

    Sizes and modification times come from a distributed scan. Only entries that the scan skips,
    such as empty and hidden files, are looked up individually.
    """
    snapshot = storage.FolderSnapshot(spark, directory)
    paths_df = materialize_rows(
        spark, enumerate(snapshot.paths()), "place int, path string", "names"
    )
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True,
        ignoreCorruptFiles=True,
        ignoreMissingFiles=True,
        __globPaths__=False,
    )
    modified_ms = F.unix_millis("modificationTime").alias("modified_ms")
    with small_file_scan_conf(spark):
        scanned_df = reader.load(directory).select("path", "length", modified_ms)
        entries_df = materialize(paths_df.join(scanned_df, "path", "left"), "entries")
    skipped_indices = (
        entry.place for entry in entries_df.filter("length IS NULL").toLocalIterator()
    )
    skipped_entries = snapshot.walk(skipped_indices, paths.is_rolling_folder)
    skipped_df = materialize_rows(spark, skipped_entries, FILE_ENTRY_SCHEMA, "files")
    return union_all(
        [entries_df.filter("length IS NOT NULL").drop("place"), skipped_df]
    )


def read_parts(parts_df: DataFrame) -> DataFrame:
    """Return one row per line, with its file ``path`` and the columns for :func:`find_read_errors`.

    Plain files are splittable, so a large one is read by many tasks. A compressed file is streamed
    through a single task. As with any file scan, the input paths are held in driver memory.
    """
    spark = parts_df.sparkSession
    uncompressed_mode = F.when(paths.is_rolling_log_part("path"), _ROLLED).otherwise(
        _PLAIN
    )
    read_mode = F.coalesce(codecs.ending_of("path"), uncompressed_mode)
    is_hidden = paths.file_name("path").rlike(r"^[._]|\._COPYING_\z")
    file_rows = (
        parts_df.filter("length > 0")
        .select(read_mode, is_hidden, "path")
        .distinct()
        .collect()
    )
    dfs = [spark.createDataFrame([], _RAW_LINE_SCHEMA).limit(0)]
    with small_file_scan_conf(spark):
        for (read_mode, hidden), files in groupby(
            sorted(file_rows), lambda file: file[:2]
        ):
            dfs.append(
                _scan_files(spark, read_mode, hidden, [file.path for file in files])
            )
    return union_all(dfs)


def _scan_files(
    spark: SparkSession, read_mode: str, hidden: bool, files: list[str]
) -> DataFrame:
    reader = spark.read.format(
        "binaryFile" if read_mode == _ROLLED else "text"
    ).options(
        ignoreCorruptFiles=True,
        ignoreMissingFiles=True,
        lineSep="\n",
        __globPaths__=False,
    )
    extension = "" if read_mode in (_PLAIN, _ROLLED) else read_mode
    if extension:
        reader = reader.options(**codecs.leave_packed(spark, extension))
    input_paths = files
    path = paths.decode_uri_path("_metadata.file_path")
    if hidden:
        input_paths, path = _mount_hidden_files(spark, reader, files, extension)
    try:
        raw_df = reader.load(input_paths)
    except AnalysisException:
        # load() fails if a file was deleted after listing, so retry with the remaining files.
        existing_files = [file for file in files if storage.exists(spark, file)]
        if existing_files == files:
            raise
        return _scan_files(spark, read_mode, hidden, existing_files)
    if read_mode == _ROLLED:
        return codecs.unpack_whole(raw_df.select(path.alias("path"), "content"))
    if extension:
        chunk = F.col("value").cast("binary")
        return codecs.unpack_pieces(
            raw_df.select(path.alias("path"), "_metadata.file_size", chunk)
        )
    # line_no combines the split offset in KB with the row's index within its partition. This orders
    # a file's lines, with gaps, without having to count them from the start of the file.
    split_offset_kb = F.shiftright("_metadata.file_block_start", 10)
    row_index = F.pmod(F.monotonically_increasing_id(), F.lit(1 << 28))
    return raw_df.select(
        path.alias("path"),
        (F.shiftleft(split_offset_kb, 28) + row_index).alias("line_no"),
        F.try_validate_utf8("value").alias("line"),
        (F.octet_length("value") + 1).alias("bytes_read"),
    )


def _mount_hidden_files(
    spark: SparkSession, reader: DataFrameReader, files: Sequence[str], extension: str
) -> tuple[list[str], Column]:
    """Create ViewFs links to hidden files, which Spark's file scans would otherwise skip.

    Return the link URIs and a column that recovers each row's original path. The mount table
    exists only in the options of ``reader``.
    """
    mount_table, links = f"logs{uuid.uuid4().hex}", []
    reader.option("fs.viewfs.impl.disable.cache", True)
    for file in files:
        link = f"/{file.encode().hex()}{extension}"
        reader.option(
            f"fs.viewfs.mounttable.{mount_table}.link.{link}",
            storage.as_uri(spark, file),
        )
        links.append(f"viewfs://{mount_table}{link}")
    encoded_path = F.substring_index(paths.file_name("_metadata.file_path"), ".", 1)
    return links, F.unhex(encoded_path).cast("string")


def with_log_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add the log's ``file_path`` and update ``line_no`` to order lines across the log's parts."""
    path = F.when(F.isnotnull("line"), F.col("path"))
    line_no = F.shiftleft(fill_null(paths.part_number(path), 0), 32) + F.col("line_no")
    return lines_df.withColumns({"file_path": paths.log_path(path), "line_no": line_no})


def find_read_errors(parts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return an ``io_error`` for each log with a part that was not fully read into ``lines_df``.

    A read is complete if the bytes read add up to the listed length and the codec reported no
    corruption. Scans do not report why a read failed, so incomplete files are rechecked in storage.
    """
    bytes_read_df = lines_df.groupBy("path").agg(
        F.sum("bytes_read").alias("bytes_read")
    )
    codec_errors_df = lines_df.filter("io_error IS NOT NULL").select("path", "io_error")
    is_incomplete = fill_null(
        F.col("bytes_read") + _BYTE_ORDER_MARK_BYTES < F.col("length"), True
    )
    failed_parts_df = materialize(
        parts_df.filter("length > 0")
        .join(bytes_read_df, "path", "left")
        .join(codec_errors_df, "path", "left")
        .filter(is_incomplete | F.isnotnull("io_error")),
        "suspects",
    )

    def diagnose_failures() -> Iterator[tuple[str, str]]:
        for part in failed_parts_df.filter(is_incomplete).toLocalIterator():
            offset = part.bytes_read or 0
            yield part.file_path, storage.diagnose_read_failure(
                spark, part.path, offset, part.length
            )

    spark = parts_df.sparkSession
    incomplete_df = materialize_rows(
        spark, diagnose_failures(), "file_path string, io_error string", "failures"
    )
    errors_df = union_all([incomplete_df, failed_parts_df.filter(~is_incomplete)])
    return errors_df.groupBy("file_path").agg(F.max("io_error").alias("io_error"))
