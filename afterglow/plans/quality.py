"""Data quality checks for daily loads."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import (
    alias_columns,
    all_of,
    any_of,
    count_status,
    fill_null,
)
from afterglow.functions.numbers import safe_ratio
from afterglow.operators.joins import union_all
from afterglow.scratch import materialize_and_count
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import APP_KEY, APPLICATIONS, DAY_KEY, FILE_KEY, LEDGER

RULE_NAMES = (
    "null_check",
    "time_validation",
    "duplicate_check",
    "min_expected_records",
    "max_failure_rate",
)


class QualityFailure(RuntimeError):
    """Raised when a loaded day fails a data quality check."""


@dataclass(frozen=True)
class QualityRules:
    """The enabled rules, their thresholds, and whether a violation fails the run."""

    enabled: tuple[str, ...] = RULE_NAMES
    required_columns: tuple[str, ...] = APP_KEY
    min_expected_records: int = 1000
    max_failure_rate: float = 0.05
    fail_on_issue: bool = False

    def __post_init__(self):
        if not self.enabled or not set(self.enabled) <= set(RULE_NAMES):
            raise ValueError(f"enabled must name some of {RULE_NAMES}")
        if not set(self.required_columns) <= set(APPLICATIONS.columns):
            raise ValueError(f"required_columns must be columns of {APPLICATIONS.name}")

    def passes(self, rule: str) -> Column:
        """Return whether the metric in the column named ``rule`` meets that rule's threshold."""
        observed = F.col(rule)
        if rule == "min_expected_records":
            return observed >= self.min_expected_records
        if rule == "max_failure_rate":
            return observed <= self.max_failure_rate
        return observed == 0


DEFAULT_RULES = QualityRules()


def quality_gate(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the quality rules for each day and cluster, and return the results.

    With ``rules.fail_on_issue``, a violation or an empty scope raises :class:`QualityFailure`.
    """
    applications = read_table(spark, source, APPLICATIONS, scope)
    metrics = _compute_quality_metrics(
        applications, read_table(spark, source, LEDGER, scope), rules
    )
    rule_results = (
        F.struct(
            F.lit(rule).alias("rule_name"),
            F.col(rule).cast("double").alias("observed"),
            rules.passes(rule).alias("passed"),
        )
        for rule in rules.enabled
    )
    day_passed = all_of(map(rules.passes, rules.enabled)).alias("day_passed")
    report = metrics.select(*DAY_KEY, F.inline(F.array(*rule_results)), day_passed)
    if rules.fail_on_issue:
        report, result_count = materialize_and_count(report, "quality")
        if not result_count:
            raise QualityFailure(f"nothing was loaded in {scope}")
        if (
            violation := report.filter("NOT passed")
            .orderBy(*DAY_KEY, "rule_name")
            .first()
        ):
            raise QualityFailure(
                f"{violation.cluster_name} on {violation.dt} breaks {violation.rule_name}: {violation.observed}"
            )
    return report


def _compute_quality_metrics(
    applications: DataFrame, ledger: DataFrame, rules: QualityRules
) -> DataFrame:
    """Compute one metric column per rule for each day and cluster present in either table."""
    is_incomplete = any_of(F.isnull(column) for column in rules.required_columns)
    application_metrics = {
        "null_check": F.count_if(is_incomplete),
        "time_validation": F.count_if(F.col("start_time") > F.col("end_time")),
        "duplicate_check": (F.count("*") > 1).cast("int"),
        "min_expected_records": F.count("*"),
    }
    has_unresolved_failure = (count_status("FAILED") > 0) & (
        count_status("SUCCESS") == 0
    )
    by_application = applications.groupBy(*APP_KEY).agg(
        *alias_columns(application_metrics)
    )
    by_file = ledger.groupBy(*FILE_KEY).agg(has_unresolved_failure.alias("lost"))
    return (
        union_all([by_application, by_file])
        .groupBy(*DAY_KEY)
        .agg(
            *(fill_null(F.sum(rule), 0).alias(rule) for rule in application_metrics),
            safe_ratio(F.count_if("lost"), F.count("lost")).alias("max_failure_rate"),
        )
    )
