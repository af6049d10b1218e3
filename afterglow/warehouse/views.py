"""Warehouse views. The same SQL defines both a catalog view and the report of that name."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterglow.defaults import LONG_RUNNING_THRESHOLD_MS, SKEW_THRESHOLD
from afterglow.functions.numbers import MINUTE_MS
from afterglow.operators.ranking import sort_balanced
from afterglow.tables import APPLICATIONS, STAGES, Table


@dataclass(frozen=True)
class View:
    """A SQL query template with a ``{table}`` placeholder for its single source table."""

    name: str
    table: Table
    query: str
    descending: tuple[str, ...] = ()

    def definition(self, table_name: str) -> str:
        sort_order = ", ".join(f"{column} DESC" for column in self.descending)
        return self.query.format(table=table_name) + (
            f"ORDER BY {sort_order}" if sort_order else ""
        )

    def over(self, rows: DataFrame) -> DataFrame:
        result_df = rows.sparkSession.sql(self.query, table=rows)
        sort_order = [F.desc(column) for column in self.descending]
        return sort_balanced(result_df, sort_order) if sort_order else result_df


def _interpolated_percentile_sql(quantile: str) -> str:
    """Build SQL to interpolate a duration percentile; ``place`` is each value's last 0-based rank."""
    lower = f"min(duration_ms) FILTER (WHERE place >= floor(last_place * {quantile}))"
    upper = f"min(duration_ms) FILTER (WHERE place >= ceil(last_place * {quantile}))"
    return f"{lower} + ({upper} - {lower}) * CAST(max(last_place) * {quantile} % 1 AS double)"


# The built-in exact percentile would buffer all durations of a cluster and day in one task.
# Instead, rank them within blocks of about a minute and combine only the per-block counts.
DAILY_APP_STATS = View(
    "spark_daily_app_stats",
    APPLICATIONS,
    f"""
    WITH totals AS (
        SELECT dt, cluster_name, count(*) AS total_apps,
            count_if(status = 'FINISHED') AS finished_apps,
            count_if(status = 'FAILED') AS failed_apps,
            count_if(status = 'KILLED') AS killed_apps,
            avg(duration_ms) AS avg_duration_ms,
            max(duration_ms) AS max_duration_ms
        FROM {{table}}
        GROUP BY dt, cluster_name
    ), tally AS (
        SELECT dt, cluster_name, duration_ms, shiftright(duration_ms, 16) AS block, count(*) AS apps
        FROM {{table}}
        WHERE duration_ms IS NOT NULL
        GROUP BY dt, cluster_name, duration_ms
    ), blocks AS (
        SELECT dt, cluster_name, block,
            sum(sum(apps)) OVER (PARTITION BY dt, cluster_name ORDER BY block) - sum(apps) AS ahead,
            sum(sum(apps)) OVER (PARTITION BY dt, cluster_name) - 1 AS last_place
        FROM tally
        GROUP BY dt, cluster_name, block
    ), placed AS (
        SELECT dt, cluster_name, duration_ms, last_place, ahead - 1
            + sum(apps) OVER (PARTITION BY dt, cluster_name, block ORDER BY duration_ms) AS place
        FROM tally JOIN blocks USING (dt, cluster_name, block)
    ), percentiles AS (
        SELECT dt, cluster_name,
            {_interpolated_percentile_sql("0.5")} AS p50_duration_ms,
            {_interpolated_percentile_sql("0.95")} AS p95_duration_ms
        FROM placed
        GROUP BY dt, cluster_name
    )
    SELECT dt, cluster_name, total_apps, finished_apps, failed_apps, killed_apps, avg_duration_ms,
        p50_duration_ms, p95_duration_ms, max_duration_ms
    FROM totals LEFT JOIN percentiles USING (dt, cluster_name)
    """,
)

SKEWED_STAGES = View(
    "spark_skewed_stages",
    STAGES,
    f"""
    SELECT dt, cluster_name, app_id, stage_id, stage_name, skew_factor, input_skew_factor,
        task_duration_max, task_duration_p50, num_tasks
    FROM {{table}}
    WHERE skew_factor > {SKEW_THRESHOLD}
    """,
    descending=("dt", "skew_factor"),
)

LONG_RUNNING_APPS = View(
    "spark_long_running_apps",
    APPLICATIONS,
    f"""
    SELECT dt, cluster_name, app_id, app_name, app_user, duration_ms,
        duration_ms / {MINUTE_MS} AS duration_minutes, status, executor_count, total_cores
    FROM {{table}}
    WHERE duration_ms > {LONG_RUNNING_THRESHOLD_MS}
    """,
    descending=("dt", "duration_ms"),
)

VIEWS = (DAILY_APP_STATS, SKEWED_STAGES, LONG_RUNNING_APPS)
