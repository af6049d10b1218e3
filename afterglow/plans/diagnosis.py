"""Jobs that write findings and tuning advice to the diagnosis table.

Each job overwrites its own previous rows within the scope, which removes stale results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import all_of
from afterglow.reports.findings import findings
from afterglow.reports.tuning import RULE_PREFIX, tuning_advice
from afterglow.sources.tables import FULL_SCOPE, Scope, Source
from afterglow.tables import DIAGNOSIS
from afterglow.warehouse.catalog import Warehouse


def diagnose_applications(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Record the failed, long-running and skewed applications, with severity and evidence."""
    return _record(findings(spark, source, scope), ~_is_tuning_rule(), scope, warehouse)


def suggest_tuning(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Record recommended configuration values for each application, with supporting evidence."""
    return _record(
        tuning_advice(spark, source, scope), _is_tuning_rule(), scope, warehouse
    )


def _is_tuning_rule() -> Column:
    return F.col("rule_id").startswith(RULE_PREFIX)


def _record(
    df: DataFrame, rule_filter: Column, scope: Scope, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.temporary(df.sparkSession)
    replace_condition = all_of([rule_filter, *scope.conditions()])
    return warehouse.replace_where(DIAGNOSIS, df, replace_condition).drop("create_time")
