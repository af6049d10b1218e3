"""Reports on SQL executions: durations, failures and associated jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterglow.functions.columns import count_status, fill_null
from afterglow.functions.numbers import MINUTE_MS, SECOND_MS
from afterglow.functions.sql_text import (
    error_signature,
    has_text,
    parse_id_list,
    extract_plan_operators,
    template,
)
from afterglow.operators.joins import skew_aware_join, prefilter_by_keys, union_all
from afterglow.operators.latest import latest_per_key
from afterglow.operators.ranking import (
    ascending,
    descending_order,
    sort_balanced,
    top_n_per_group,
)
from afterglow.reports.league import top_n_per_day_and_cluster
from afterglow.scratch import materialize_and_count
from afterglow.sources.tables import FULL_SCOPE, Scope, Source, read_table
from afterglow.tables import (
    APP_KEY,
    APPLICATIONS,
    DAY_KEY,
    JOBS,
    SQL_EXECUTIONS,
    STAGES,
)

_EXECUTION_KEY = ("app_id", "execution_id")

# Maps each execution cost metric to the stage column that is summed to compute it.
_STAGE_COSTS = {
    "stage_ms": "duration_ms",
    "task_count": "num_tasks",
    "input_bytes": "input_bytes",
    "output_bytes": "output_bytes",
    "shuffle_read_bytes": "shuffle_read_bytes",
    "shuffle_write_bytes": "shuffle_write_bytes",
}


def latest_sql_executions(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the most recently started SQL executions per day and cluster."""
    output_cols = (
        *_EXECUTION_KEY,
        "sql_text",
        "status",
        "duration_sec",
        "start_time",
        "end_time",
    )
    return top_n_per_day_and_cluster(
        _read_sql_executions(spark, source, scope), "start_time", output_cols, limit
    )


def longest_sql_executions(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 20
) -> DataFrame:
    """Return the longest-running SQL executions per day and cluster, with a SQL text preview."""
    executions = (
        read_table(spark, source, SQL_EXECUTIONS, scope)
        .withColumn("sql_preview", F.substring("sql_text", 1, 100))
        .withColumn("duration_minutes", F.col("duration_ms") / MINUTE_MS)
    )
    output_cols = (*_EXECUTION_KEY, "sql_preview", "duration_minutes", "status")
    return top_n_per_day_and_cluster(executions, "duration_ms", output_cols, limit)


def failed_sql_executions(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return all failed SQL executions with their error messages, newest first."""
    failed = _read_sql_executions(spark, source, scope).filter("status = 'FAILED'")
    output_cols = (
        *DAY_KEY,
        *_EXECUTION_KEY,
        "start_time",
        "sql_text",
        "error_message",
        "duration_sec",
    )
    return sort_balanced(failed.select(*output_cols), descending_order("start_time"))


def search_sql_text(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    keyword: str = "INSERT"
) -> DataFrame:
    """Return executions whose SQL text contains ``keyword`` (literal, case-sensitive match)."""
    return (
        _read_sql_executions(spark, source, scope)
        .filter(F.col("sql_text").contains(keyword))
        .select(*DAY_KEY, *_EXECUTION_KEY, "start_time", "sql_text", "duration_sec")
    )


def sql_stats_by_app(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Compute SQL execution counts by status, and mean and maximum duration, per application."""
    executions = read_table(spark, source, SQL_EXECUTIONS, scope)
    return executions.groupBy(*DAY_KEY, "app_id").agg(
        F.count("*").alias("total_sql_executions"),
        count_status("SUCCEEDED").alias("succeeded"),
        count_status("FAILED").alias("failed"),
        (F.avg("duration_ms") / SECOND_MS).alias("avg_duration_sec"),
        (F.max("duration_ms") / SECOND_MS).alias("max_duration_sec"),
    )


def sql_heavy_apps(
    spark: SparkSession,
    source: Source,
    *,
    scope: Scope = FULL_SCOPE,
    more_than: int = 10
) -> DataFrame:
    """Return applications whose SQL execution count exceeds ``more_than``.

    Duplicate application rows multiply the failed execution count, as they would in a plain join.
    """
    execution_counts = (
        read_table(spark, source, SQL_EXECUTIONS, scope)
        .groupBy(*APP_KEY)
        .agg(
            F.count_distinct("execution_id").alias("sql_execution_count"),
            count_status("FAILED").alias("failures"),
        )
        .filter(F.col("sql_execution_count") > more_than)
    )
    apps = read_table(spark, source, APPLICATIONS, scope)
    app_versions = apps.groupBy(*APP_KEY, "app_name", "duration_ms").count()
    return skew_aware_join(app_versions, execution_counts, APP_KEY).select(
        *DAY_KEY,
        "app_id",
        "app_name",
        F.col("duration_ms").alias("app_duration_ms"),
        "sql_execution_count",
        (F.col("count") * F.col("failures")).alias("failed_sql_count"),
        (F.col("duration_ms") / MINUTE_MS).alias("app_duration_minutes"),
    )


def sql_with_app_jobs(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE, limit: int = 50
) -> DataFrame:
    """Join the latest SQL executions per day and cluster to all jobs of the same application.

    For a SQL gateway, this join could fan out to millions of executions times millions of jobs.
    Only the first ``limit`` executions per day and the first ``limit`` jobs per application can
    appear in the first ``limit`` joined rows, so both sides are limited before the join.
    """
    sql_cols = ("sql_preview", "job_ids", "sql_duration_sec")
    job_cols = ("job_duration_sec", "job_status")
    latest_first = descending_order("start_time", *_EXECUTION_KEY, *sql_cols)
    latest_sql = top_n_per_group(
        _read_sql_previews(spark, source, scope), DAY_KEY, latest_first, limit, "sql_no"
    )
    latest_sql, row_count = materialize_and_count(latest_sql, "latest")
    jobs = prefilter_by_keys(
        _read_job_outcomes(spark, source, scope), latest_sql, row_count, *APP_KEY
    )
    first_jobs = top_n_per_group(
        jobs, APP_KEY, ascending("job_id", *job_cols), limit, "job_no"
    )
    joined = latest_sql.join(first_jobs, list(APP_KEY), "left")
    return top_n_per_day_and_cluster(
        joined, "start_time", (*_EXECUTION_KEY, "job_id", *sql_cols, *job_cols), limit
    )


def sql_with_linked_jobs(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Join each SQL execution to the jobs in its ``job_ids``, flagging whether each was found.

    Either table may have duplicate keys. An outer join can split a hot key on only one side, so
    matched and unmatched rows are computed separately and then unioned.
    """
    linked_job_id = F.explode_outer(parse_id_list("job_ids"))
    links = _read_sql_previews(spark, source, scope).withColumn("job_id", linked_job_id)
    jobs = _read_job_outcomes(spark, source, scope)
    matched = skew_aware_join(links, jobs, JOBS.key).withColumn(
        "is_stored", F.lit(True)
    )
    unmatched = skew_aware_join(
        links, jobs.select(*JOBS.key).distinct(), JOBS.key, "left_anti"
    )
    return union_all([matched, unmatched]).select(
        *DAY_KEY,
        *_EXECUTION_KEY,
        "job_id",
        F.isnotnull("is_stored").alias("job_found"),
        "sql_preview",
        "sql_duration_sec",
        "job_duration_sec",
        "job_status",
    )


def sql_stage_costs(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate I/O, shuffle and skew metrics per SQL execution from the stages of its jobs.

    Uses the latest record for each execution and stage. A stage counts in full for every execution
    that lists its job. Stages are pre-aggregated by job, so an execution joins to one row per job.
    """
    skew = F.col("skew_factor")
    skew_sort_key = F.when(
        skew > 0, F.struct(skew, F.bitwise_not("stage_id").alias("earliness"))
    )
    job_costs = (
        latest_per_key(read_table(spark, source, STAGES, scope), STAGES.key)
        .filter("job_id >= 0")
        .groupBy(*JOBS.key)
        .agg(
            F.count("*").alias("stage_count"),
            *(F.sum(column).alias(cost) for cost, column in _STAGE_COSTS.items()),
            F.max(skew_sort_key).alias("most_skewed"),
        )
    )
    raw_executions = read_table(spark, source, SQL_EXECUTIONS, scope)
    executions = latest_per_key(raw_executions, SQL_EXECUTIONS.key)
    linked_job_id = F.explode_outer(parse_id_list("job_ids")).alias("job_id")
    return (
        skew_aware_join(
            executions.select(*SQL_EXECUTIONS.key, linked_job_id),
            job_costs,
            JOBS.key,
            "left",
        )
        .groupBy(*SQL_EXECUTIONS.key)
        .agg(
            *(
                fill_null(F.sum(cost), 0).alias(cost)
                for cost in ("stage_count", *_STAGE_COSTS)
            ),
            F.max("most_skewed").skew_factor.alias("max_skew_factor"),
            F.bitwise_not(F.max("most_skewed").earliness).alias("max_skew_stage_id"),
        )
    )


def sql_template_stats(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate execution counts, failures and durations per SQL template.

    Statements that differ only in their literals share a template.
    """
    executions = read_table(spark, source, SQL_EXECUTIONS, scope).filter(
        has_text("sql_text")
    )
    return executions.groupBy(template("sql_text").alias("template")).agg(
        F.count("*").alias("executions"),
        count_status("FAILED").alias("failed"),
        F.count_distinct(*APP_KEY).alias("app_count"),
        F.sum("duration_ms").alias("total_duration_ms"),
        F.max("duration_ms").alias("max_duration_ms"),
    )


def sql_error_signatures(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Group failed executions by cluster and error signature to identify the costliest causes."""
    failed = read_table(spark, source, SQL_EXECUTIONS, scope).filter(
        "status = 'FAILED'"
    )
    return failed.groupBy(
        "cluster_name", error_signature("error_message").alias("signature")
    ).agg(
        F.count("*").alias("failures"),
        F.count_distinct("dt", "app_id").alias("app_count"),
        F.sum("duration_ms").alias("lost_ms"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def plan_operator_usage(
    spark: SparkSession, source: Source, *, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Aggregate execution counts, failures and durations per day, cluster and physical operator."""
    return (
        read_table(spark, source, SQL_EXECUTIONS, scope)
        .withColumn(
            "operator", F.explode(extract_plan_operators("physical_plan_description"))
        )
        .groupBy(*DAY_KEY, "operator")
        .agg(
            F.count("*").alias("executions"),
            count_status("FAILED").alias("failed"),
            (F.avg("duration_ms") / SECOND_MS).alias("avg_duration_sec"),
            (F.max("duration_ms") / SECOND_MS).alias("max_duration_sec"),
        )
    )


def _read_sql_executions(
    spark: SparkSession, source: Source, scope: Scope
) -> DataFrame:
    executions = read_table(spark, source, SQL_EXECUTIONS, scope)
    return executions.withColumn("duration_sec", F.col("duration_ms") / SECOND_MS)


def _read_sql_previews(spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
    return _read_sql_executions(spark, source, scope).select(
        *SQL_EXECUTIONS.key,
        "start_time",
        "job_ids",
        F.substring("sql_text", 1, 80).alias("sql_preview"),
        F.col("duration_sec").alias("sql_duration_sec"),
    )


def _read_job_outcomes(spark: SparkSession, source: Source, scope: Scope) -> DataFrame:
    return read_table(spark, source, JOBS, scope).select(
        *JOBS.key,
        (F.col("duration_ms") / SECOND_MS).alias("job_duration_sec"),
        F.col("status").alias("job_status"),
    )
