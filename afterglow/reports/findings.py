"""Diagnosis rules that flag an application as failed, long-running or skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.defaults import (
    LONG_RUNNING_THRESHOLD_MS,
    SEVERE_SKEW_THRESHOLD,
    SKEW_THRESHOLD,
)
from afterglow.operators.joins import union_all
from afterglow.operators.ranking import ascending, top_n_per_group
from afterglow.reports.rules import (
    ACTIONABLE_SEVERITIES,
    Rule,
    apply_rules,
    severity_order,
)
from afterglow.scratch import materialize
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, APPLICATIONS, DIAGNOSIS, STAGES


def findings(
    spark: SparkSession, source: Source, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return one row per application and rule triggered by any of the application's stored rows.

    ``observed`` is the value that triggered the rule, and ``stage_id`` is the most skewed stage.
    """
    is_failed = F.col("status") == "FAILED"
    flagged_apps = (
        read_table(spark, source, APPLICATIONS, scope)
        .filter(is_failed | (F.col("duration_ms") > LONG_RUNNING_THRESHOLD_MS))
        .select(*APP_KEY, "status", "duration_ms")
    )
    skewed_stages = (
        read_table(spark, source, STAGES, scope)
        .filter(F.col("skew_factor") > SKEW_THRESHOLD)
        .select(*APP_KEY, "stage_id", "skew_factor")
    )
    app_metrics = (
        union_all([flagged_apps, skewed_stages])
        .groupBy(*APP_KEY)
        .agg(
            F.bool_or(is_failed).alias("has_failed"),
            F.max("duration_ms").alias("duration_ms"),
            F.max_by("stage_id", F.struct("skew_factor", -F.col("stage_id"))).alias(
                "stage_id"
            ),
            F.max("skew_factor").alias("skew_factor"),
        )
    )
    return apply_rules(app_metrics, _build_diagnosis_rules())


def top_diagnoses(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return each day's most severe findings across clusters, with daily totals by severity."""
    severity = F.col("severity")
    actionable = materialize(
        findings(spark, source, scope).filter(severity.isin(*ACTIONABLE_SEVERITIES)),
        "found",
    )
    daily_totals = actionable.groupBy("dt").agg(
        F.count_if(severity == "CRITICAL").alias("day_critical"),
        F.count_if(severity == "WARNING").alias("day_warning"),
    )
    output_cols = ("cluster_name", "app_id", "rule_id")
    return (
        top_n_per_group(
            actionable, ["dt"], [severity_order(), *ascending(*output_cols)], limit
        )
        .join(daily_totals, "dt")
        .select(
            "dt", "rank_no", *output_cols, "severity", "day_critical", "day_warning"
        )
    )


def stored_diagnoses(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    severities: Sequence[str] = ACTIONABLE_SEVERITIES,
) -> DataFrame:
    """Return findings, suggestions and evidence from the diagnosis table, most severe first."""
    return (
        read_table(spark, source, DIAGNOSIS, scope)
        .filter(F.col("severity").isin(list(severities)))
        .select(*DIAGNOSIS.key, *DIAGNOSIS.attributes)
        .orderBy(severity_order(), *DIAGNOSIS.key)
    )


def _build_diagnosis_rules() -> list[Rule]:
    duration = F.col("duration_ms")
    skew = F.col("skew_factor")
    return [
        Rule(
            rule_id="app_failed",
            description="The application failed",
            condition=F.col("has_failed"),
            severity=F.lit("CRITICAL"),
            evidence=["has_failed"],
            suggestion=F.lit(
                "Look up its failed jobs and SQL executions for the first error."
            ),
        ),
        Rule(
            rule_id="long_running",
            description="The application ran for more than an hour",
            condition=duration > LONG_RUNNING_THRESHOLD_MS,
            severity=F.lit("INFO"),
            evidence=["duration_ms"],
            suggestion=F.lit(
                "Check its slowest stages, and whether its executors sit idle."
            ),
            extras={"observed": duration.cast("double")},
        ),
        Rule(
            rule_id="stage_skew",
            description="A stage's slowest task took far longer than its median task",
            condition=skew > SKEW_THRESHOLD,
            severity=F.when(skew > SEVERE_SKEW_THRESHOLD, "CRITICAL").otherwise(
                "WARNING"
            ),
            evidence=["stage_id", "skew_factor"],
            suggestion=F.format_string(
                "Find the hot keys of stage %d and split them.", "stage_id"
            ),
            extras={"observed": skew, "stage_id": F.col("stage_id")},
        ),
    ]
