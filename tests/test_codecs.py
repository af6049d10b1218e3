"""Tests for log file decompression. The corrupt inputs are intentional."""

import bz2
import contextlib
import gzip
import json
import zlib

import pytest
from afterglow.sources.logs import LogArchive
from afterglow.sources.tables import Scope
from afterglow.tables import APPLICATIONS, LEDGER, LOG_ARCHIVE
from tests.support.events import to_file_bytes, job_start
from tests.support.tables import DAY, create_dataframe, values

UNCOMPRESSED_LOG = to_file_bytes(job_start(job_id) for job_id in range(20_000))
CODEC_EXTENSIONS = ["gz", "bz2", "deflate", "lz4", "snappy", "zstd"]


@pytest.fixture
def pack(spark):
    """Return a compression function. Spark codecs use the JVM classes that write real event logs."""

    def compress(extension: str, data: bytes) -> bytes:
        if stdlib_codec := {"gz": gzip, "bz2": bz2, "deflate": zlib}.get(extension):
            return stdlib_codec.compress(data)
        factory = spark._jvm.org.apache.spark.io.CompressionCodec
        buffer = spark._jvm.java.io.ByteArrayOutputStream()
        stream = factory.createCodec(
            spark._jsc.getConf(), extension
        ).compressedOutputStream(buffer)
        stream.write(data)
        stream.close()
        return bytes(buffer.toByteArray())

    return compress


def test_recovers_lines_from_truncated_file(spark):
    row = {"file_path": "cut.gz", "content": gzip.compress(b"a\nb\n")[:-4]}
    logs = LogArchive(create_dataframe(spark, LOG_ARCHIVE, [row]))
    assert values(logs.lines(logs.pick(Scope(dt=DAY))), "line") == ["a", "b"]
