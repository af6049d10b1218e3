"""File system utilities that use the Spark session's Hadoop configuration."""

import random
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PATHS_PER_CALL = 10_000


class FileEntry(NamedTuple):
    path: str
    length: int
    modified_ms: int


class LockTimeout(RuntimeError):
    """Raised when another job does not release a lock before the timeout."""


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path`` with its scheme, as it appears in Spark's file listings."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    return resolve_hadoop_path(spark, path)[1].toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small, job-owned directory, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def walk(
    spark: SparkSession,
    root: str,
    dir_filter: Callable[[str], bool],
    file_filter: Callable[[str, int], bool],
) -> Iterator[FileEntry]:
    """Yield the files under ``root``, including empty and hidden ones, using paginated listings.

    ``dir_filter`` takes a directory path and decides whether to recurse into it. ``file_filter``
    takes a file's parent directory and modification time and decides whether to yield the file.
    State is kept only for the current directory and its ancestors.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, root)
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield from _iter_file_entries(
            spark, root, statuses.next(), dir_filter, file_filter
        )


def _iter_file_entries(
    spark: SparkSession,
    parent: str,
    status,
    dir_filter: Callable[[str], bool],
    file_filter: Callable[[str, int], bool],
) -> Iterator[FileEntry]:
    if status.isDirectory():
        if dir_filter(folder := status.getPath().toString()):
            yield from walk(spark, folder, dir_filter, file_filter)
    elif file_filter(parent, modified_ms := status.getModificationTime()):
        yield FileEntry(status.getPath().toString(), status.getLen(), modified_ms)


class FolderSnapshot:
    """A point-in-time, non-recursive directory listing.

    Paths are fetched from the JVM in batches; other metadata takes several calls per entry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        self._spark = spark
        self._folder = folder
        self._statuses = file_system.listStatus(hadoop_path)

    def paths(self) -> Iterator[str]:
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(self._statuses)
        paths = getattr(jvm, "scala.Predef").genericWrapArray(paths)
        for start in range(0, len(self._statuses), _PATHS_PER_CALL):
            yield from paths.slice(start, start + _PATHS_PER_CALL).mkString("\0").split(
                "\0"
            )

    def walk(
        self, indices: Iterable[int], dir_filter: Callable[[str], bool]
    ) -> Iterator[FileEntry]:
        """Like :func:`walk`, but limited to the entries at ``indices`` in :meth:`paths`."""
        for index in indices:
            status = self._statuses[index]
            yield from _iter_file_entries(
                self._spark, self._folder, status, dir_filter, lambda *_: True
            )


def diagnose_read_failure(
    spark: SparkSession, path: str, offset: int, length: int
) -> str:
    """Probe storage to explain why reading a file listed at ``length`` bytes stopped at ``offset``.

    File system configuration errors are raised, since they are not specific to the file.
    """
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        if (
            current_length := file_system.getFileStatus(hadoop_path).getLen()
        ) != length:
            return (
                f"the file was listed with {length} bytes but now has {current_length}"
            )
        stream = file_system.open(hadoop_path)
        try:
            stream.seek(min(offset, length))
            stream.readNBytes(1 << 20)
        finally:
            stream.close()
    except Py4JJavaError as error:
        io_exception = getattr(spark._jvm, "java.io.IOException")._java_lang_class
        if not io_exception.isInstance(error.java_exception):
            raise
        return error.java_exception.toString()
    return f"the read broke off after {offset} of {length} bytes, but storage now serves the next"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


@contextmanager
def lock(spark: SparkSession, folder: str, wait_seconds: float) -> Iterator[None]:
    """Acquire an exclusive lock, backed by ``folder``, across all threads and applications.

    Each caller creates a marker there and holds the lock if no other marker exists; otherwise it
    deletes its marker and retries. This avoids atomic create, which object stores lack. A killed
    job's marker must be removed manually, since there is no way to know it has stopped writing.
    """
    name = f"claim-{uuid.uuid4().hex}"
    deadline = time.monotonic() + wait_seconds
    file_system, marker_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    while True:
        file_system.mkdirs(marker_path)
        try:
            if not (
                other_markers := [
                    entry for entry in list_directory(spark, folder) if entry != name
                ]
            ):
                yield
                return
        finally:
            file_system.delete(marker_path, False)
        if time.monotonic() >= deadline:
            raise LockTimeout(
                f"{folder}/{other_markers[0]} is held; remove it if its job is dead"
            )
        time.sleep(random.uniform(0.05, 0.5))
