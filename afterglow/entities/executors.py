"""Extract executor hosts, resources and lifetimes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.entities.order import last_event, null_if_before
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import MEGABYTE, floor_div, safe_int_count
from afterglow.sources.event_fields import EXECUTOR_ADDED, EXECUTOR_REMOVED
from afterglow.sources.events import is_event_type
from afterglow.tables import UNKNOWN

KINDS = (EXECUTOR_ADDED, EXECUTOR_REMOVED)


def executors(events: DataFrame) -> DataFrame:
    """Return one row per log and added executor. Re-adding one clears its earlier removal."""
    added = last_event(
        is_event_type(EXECUTOR_ADDED), "event_time", "host", "total_cores", "max_memory"
    )
    removed = last_event(is_event_type(EXECUTOR_REMOVED), "event_time")
    return (
        events.filter(is_event_type(*KINDS) & F.isnotnull("executor_id"))
        .groupBy("file_path", "executor_id")
        .agg(added.alias("added"), removed.alias("removed"))
        .filter("added IS NOT NULL")
        .select(
            "file_path",
            "executor_id",
            fill_null("added.host", UNKNOWN).alias("host"),
            F.col("added.event_time").alias("add_time"),
            null_if_before("removed", "added")["event_time"].alias("remove_time"),
            safe_int_count("added.total_cores").alias("total_cores"),
            floor_div("added.max_memory", MEGABYTE).alias("max_memory_mb"),
        )
    )
