"""Read corpus tables, each stored as ``<name>.parquet`` in the corpus directory.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and the 0/1 flags
quality and toxic; ``benchmark`` has item_id and text; ``pages`` has page_id, url and html.
"""

from pyspark.sql import DataFrame, SparkSession

from afterglow import storage

_ROW_GROUP_BYTES = 128 << 20
_MIN_BYTES_PER_TASK = 1 << 20


def read_corpus(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a single small file so it isn't processed by one task."""
    path = f"{corpus_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    num_partitions = min(
        status.getLen() // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    if status.isFile() and status.getLen() <= _ROW_GROUP_BYTES and num_partitions > 1:
        return df.repartition(num_partitions, df.columns[0])
    return df
