"""Evaluate rules against application metrics to produce rows for the diagnosis table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterglow.tables import APP_KEY

SEVERITIES = ["CRITICAL", "WARNING", "INFO"]
ACTIONABLE_SEVERITIES = ("CRITICAL", "WARNING")


def severity_order() -> Column:
    return F.array_position(F.lit(SEVERITIES), F.col("severity")).asc()


@dataclass(frozen=True)
class Rule:
    """A diagnostic rule evaluated against one row of metrics per application.

    ``evidence`` lists the columns stored as JSON with each finding. ``extras`` defines additional
    output columns for callers that act on the finding.
    """

    rule_id: str
    description: str
    condition: Column
    severity: Column
    evidence: Sequence[str]
    suggestion: Column
    extras: Mapping[str, Column] = field(default_factory=dict)


def apply_rules(app_metrics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per application and matching rule, in a single pass over ``app_metrics``.

    Each key in a rule's ``extras`` becomes a column, which is null for rules that do not define it.
    """
    extra_cols = dict.fromkeys(name for rule in rules for name in rule.extras)

    def build_finding(rule: Rule) -> Column:
        return F.struct(
            F.lit(rule.rule_id).alias("rule_id"),
            rule.severity.alias("severity"),
            *(rule.extras.get(name, F.lit(None)).alias(name) for name in extra_cols),
            F.lit(rule.description).alias("rule_desc"),
            F.to_json(F.struct(*rule.evidence)).alias("diagnosis_detail"),
            rule.suggestion.alias("suggestion"),
        )

    candidates = F.array(
        *(F.when(rule.condition, build_finding(rule)) for rule in rules)
    )
    return app_metrics.select(*APP_KEY, F.inline(F.array_compact(candidates)))
