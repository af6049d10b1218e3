"""SparkSession configuration and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this, Spark averages block sizes above 2000 partitions, which hides hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.hadoop.hive.exec.dynamic.partition.mode": "nonstrict",
    # Most logs are small and slow to parse. The default open cost limits a task to 32 files.
    "spark.sql.files.openCostInBytes": "128k",
    # A load generates more classes than the default cache holds, and streaming reruns it often.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM never JIT-compiles larger methods, such as those generated for wide events.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the default job configs. Resources are left to spark-submit."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, items: Iterable[Item], action: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run ``action`` on a small set of items, one thread per item, and wait for all results.

    A table write uses a few dozen tasks at most, so writing tables sequentially would leave most
    of the cluster idle.
    """
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
