"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized as Parquet, which truncates lineage, survives executor loss
and gives the planner accurate size statistics. All data is written under a per-process directory
that is deleted when Spark shuts down.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import islice
from threading import Lock
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterglow import storage
from afterglow.functions.columns import ColumnOrName

PAGE_ROWS = 50_000

_run_dirs: dict[str, str] = {}
_run_dirs_lock = Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_active_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active workspace or this run's scratch directory."""
    return f"{_active_workspace.get() or _get_run_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch data to a temporary directory that is deleted on exit."""
    with _temp_dir(spark, "workspace") as workspace_dir:
        token = _active_workspace.set(workspace_dir)
        try:
            yield
        finally:
            _active_workspace.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads them back."""
    output_dir = new_scratch_path(rows.sparkSession, label)
    materialized_df = _write(rows, output_dir)
    _materialized_paths[materialized_df] = output_dir
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that are no longer needed."""
    for df in dfs:
        file_system, path = storage.resolve_hadoop_path(
            df.sparkSession, _materialized_paths.pop(df)
        )
        file_system.delete(path, True)


def materialize_and_count(
    rows: DataFrame, label: str, condition: ColumnOrName | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and, in the same pass, count all or those matching ``condition``."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(
        rows.observe(observation, count_expr.alias("count")), label
    )
    return materialized_df, observation.get["count"]


def materialize_rows(
    spark: SparkSession, rows: Iterable[tuple], ddl: str, label: str
) -> DataFrame:
    """Materialize driver-side rows, holding one batch in memory at a time."""
    rows = iter(rows)
    output_dir = new_scratch_path(spark, label)
    schema = StructType.fromDDL(ddl)
    materialized_df = spark.createDataFrame([], schema).limit(0)
    while batch := list(islice(rows, PAGE_ROWS)):
        table = pa.table(list(map(list, zip(*batch, strict=True))), schema.names)
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(
            output_dir, mode="append"
        )
        materialized_df = spark.read.schema(schema).parquet(output_dir)
    return materialized_df


@contextmanager
def materialized(
    rows: DataFrame, label: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit. Useful for large intermediate results."""
    with _temp_dir(rows.sparkSession, label) as output_dir:
        yield _write(rows, output_dir, *partition_by)


def _write(rows: DataFrame, output_dir: str, *partition_by: str) -> DataFrame:
    rows.write.parquet(output_dir, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def _get_run_dir(spark: SparkSession) -> str:
    with _run_dirs_lock:
        root = get_scratch_root(spark)
        if root not in _run_dirs:
            run_dir = f"{root}/afterglow-{uuid.uuid4().hex}"
            file_system, path = storage.resolve_hadoop_path(spark, run_dir)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _run_dirs[root] = storage.qualify_path(spark, run_dir)
        return _run_dirs[root]


@contextmanager
def _temp_dir(spark: SparkSession, label: str) -> Iterator[str]:
    scratch_dir = new_scratch_path(spark, label)
    try:
        yield scratch_dir
    finally:
        file_system, path = storage.resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)
