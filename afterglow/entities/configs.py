"""Extract the Spark, system and Java properties logged by an application."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.functions.redaction import ConfigPolicy
from afterglow.operators.ranking import ascending, top_n_per_group
from afterglow.sources.event_fields import ENVIRONMENT_UPDATE
from afterglow.sources.events import is_event_type
from afterglow.sources.properties import with_allowed_properties

KINDS = (ENVIRONMENT_UPDATE,)
CATEGORIES = ["spark", "system", "java"]


def settings(events: DataFrame, policy: ConfigPolicy) -> DataFrame:
    """Return the latest value per log, category and key allowed by ``policy``.

    Entries count toward the per-log limit in log order: by event, then by category within an
    event. A key repeated within an event counts once, at its first position. Earlier categories
    get a higher ``precedence``.
    """
    key_columns = ("file_path", "config_category", "config_key")
    entries = (
        with_allowed_properties(events.filter(is_event_type(*KINDS)), policy)
        .select("file_path", "line_no", F.inline("properties"))
        .groupBy(*key_columns, "line_no")
        .agg(
            F.min("place").alias("place"),
            F.max_by("config_value", "place").alias("config_value"),
        )
        .withColumn(
            "section", F.array_position(F.lit(CATEGORIES), F.col("config_category"))
        )
    )
    log_order = ascending("line_no", "section", "place")
    return (
        top_n_per_group(entries, ["file_path"], log_order, policy.max_configs_per_app)
        .groupBy(*key_columns)
        .agg(
            F.max_by("config_value", "line_no").alias("config_value"),
            (-F.min("section")).alias("precedence"),
        )
    )
