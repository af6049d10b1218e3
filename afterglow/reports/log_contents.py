"""Reports that inspect raw event logs and preview how they would be loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.entities import configs
from afterglow.functions.columns import fill_null
from afterglow.functions.numbers import elapsed
from afterglow.functions.redaction import AUDIT_POLICY, ConfigPolicy
from afterglow.functions.sql_text import has_text, statement
from afterglow.operators.latest import latest_per_key
from afterglow.operators.longest_paths import longest_paths
from afterglow.sources.event_fields import (
    SQL_START,
    STAGE_COMPLETED,
    select_event_fields,
)
from afterglow.sources.events import decode, parse_lines
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_lines


def decode_events(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Count the lines of each log by class (event, blank or skipped) and event type."""
    line_class = (
        F.when(F.isnotnull("kind"), "event")
        .when(has_text("line"), "skipped")
        .otherwise("blank")
    )
    return (
        parse_lines(read_lines(spark, source, scope))
        .groupBy(
            "file_path",
            line_class.alias("line_class"),
            fill_null("kind", "").alias("kind"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def classify_sql_text(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Identify the field that supplies the SQL text of each execution start event.

    Executions whose ``text_source`` is 'none' are not loaded.
    """
    fields = select_event_fields([SQL_START], "execution_id", "sql_text", "description")
    text_source = (
        F.when(has_text("sql_text"), "sql_text")
        .when(F.isnotnull("statement"), "description")
        .otherwise("none")
    )
    return (
        decode(read_lines(spark, source, scope), fields)
        .withColumn("statement", statement("sql_text", "description"))
        .select(
            "file_path",
            "line_no",
            "execution_id",
            text_source.alias("text_source"),
            F.col("statement").alias("sql_text"),
        )
    )


def audit_config_keys(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    policy: ConfigPolicy = AUDIT_POLICY,
) -> DataFrame:
    """List each log's Spark, system and Java config keys, flagging secrets and omitting values."""
    events = decode(
        read_lines(spark, source, scope), select_event_fields(configs.KINDS)
    )
    return configs.settings(events, policy).drop("precedence")


def stage_critical_path(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute the critical path duration and maximum DAG depth of each completed stage.

    ``path_ms`` is a lower bound on the time to complete the stage, regardless of executor count.
    """
    time_cols = ("submission_time", "completion_time")
    fields = select_event_fields(
        [STAGE_COMPLETED], "stage_id", "parent_ids", *time_cols
    )
    completions = decode(read_lines(spark, source, scope), fields).select(
        F.col("file_path").alias("graph"),
        F.col("stage_id").alias("node"),
        "line_no",
        elapsed(*time_cols).alias("weight"),
        F.col("parent_ids").alias("parents"),
    )
    stages = latest_per_key(
        completions.filter("node IS NOT NULL"), ["graph", "node"], ["line_no"]
    )
    return longest_paths(stages).toDF(
        "file_path", "stage_id", "duration_ms", "path_ms", "depth"
    )
