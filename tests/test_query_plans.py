"""Test the query plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from afterglow import reports
from afterglow.cli.registry import discover_jobs
from afterglow.entities import stages as stage_entities
from afterglow.entities.applications import identify
from afterglow.entities.extraction import Extraction
from afterglow.entities.jobs import jobs
from afterglow.operators.joins import skew_aware_join, salted_join
from afterglow.operators.latest import latest_per_key
from afterglow.plans.maintenance import copy_tables
from afterglow.reports import applications, stages, tasks
from afterglow.scratch import materialize
from afterglow.sources.logs import LogTables
from afterglow.sources.tables import Scope
from afterglow.tables import ENTITY_TABLES, STAGES, TASKS
from tests.support.events import app_start, collected, task_end
from tests.support.plans import DISABLE_AUTO_BROADCAST_CONF, get_physical_plan
from tests.support.session import settings
from tests.support.tables import DAY, values, write_tables

REPORTS = discover_jobs(reports)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, mixed_tables, name
):
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        plan = get_physical_plan(REPORTS[name](spark, mixed_tables))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_scope_prunes_partitions_and_pushes_down_predicates(
    spark, mixed_tables, warehouse
):
    copy_tables(mixed_tables, warehouse, [STAGES])
    report = stages.skewed_stages(
        spark, warehouse, scope=Scope(dt=DAY, cluster="north")
    )
    plan = get_physical_plan(report, "formatted")
    assert re.search(rf"PartitionFilters: .*dt#\d+ = {DAY}", plan)
    assert re.search(
        r"PushedFilters: .*EqualTo\(cluster_name,north\).*GreaterThan\(skew_f", plan
    )
    assert "shuffle_read_bytes" not in plan


def test_top_n_limit_is_applied_before_shuffle(spark, mixed_tables):
    plan = get_physical_plan(applications.longest_apps(spark, mixed_tables))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_lines_are_scanned_and_parsed_once(spark, mixed_tables):
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF):
        report = tasks.task_duration_percentiles(spark, mixed_tables)
        report.collect()
    assert (
        get_physical_plan(report).count("FileScan")
        == get_physical_plan(report).count("from_json(")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["approx_task_percentiles", "wasted_task_time", "decode_events"]
)
def test_scope_filters_lines_before_parsing(spark, mixed_tables, name):
    plan = get_physical_plan(REPORTS[name](spark, mixed_tables, scope=Scope(dt=DAY)))
    assert re.search(
        r"(?s)from_json.*LeftSemi.*FileScan parquet \[file_path#\d+,line", plan
    )


def test_extraction_prunes_partitions_by_event_type(spark, mixed_tables):
    logs = LogTables(spark, mixed_tables)
    with logs.parse(logs.pick(Scope(dt=DAY)), Extraction().fields(ENTITY_TABLES)) as (
        _,
        events,
    ):
        plan = get_physical_plan(jobs(events), "formatted")
    assert re.search(r"PartitionFilters: .*kind#\d+ IN \(\w+JobStart,\w+JobEnd\)", plan)


def test_stage_statistics_scan_task_events_once(spark, mixed_tables, monkeypatch):
    def materialize_spy(df, label):
        plans.append(get_physical_plan(df, "formatted"))
        return materialize(df, label)

    plans, logs = [], LogTables(spark, mixed_tables)
    monkeypatch.setattr(stage_entities, "materialize", materialize_spy)
    fields = Extraction(task_statistics=True).fields([STAGES])
    with logs.parse(logs.pick(Scope(dt=DAY)), fields) as (_, events):
        plans.append(
            get_physical_plan(
                stage_entities.stages(events, with_task_statistics=True), "formatted"
            )
        )
    assert (
        len(re.findall(r"PartitionFilters: .*= SparkListenerTaskEnd", "".join(plans)))
        == 1
    )


def get_max_partition_size(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_tasks_from_large_log_are_sorted_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    def latest_per_key_spy(df, key, by):
        partition_sizes.append(get_max_partition_size(df))
        return latest_per_key(df, key, by)

    later_events = [task_end(0, n, task_id=n % 1500) for n in range(2000)]
    earlier_events = [task_end(0, 7, task_id=n) for n in (0, 1500)]
    attempts = {
        "attempt_1": [app_start("a"), *earlier_events],
        "attempt_2": [app_start("a"), *later_events],
    }
    partition_sizes = []
    logs = LogTables(spark, write_tables(tmp_path, collected(attempts)))
    monkeypatch.setattr(
        "afterglow.entities.extraction.latest_per_key", latest_per_key_spy
    )
    monkeypatch.setattr("afterglow.entities.extraction.SLICE_LINES", 100)
    monkeypatch.setattr("afterglow.operators.latest.ROWS_PER_SORT", 200)
    extraction = Extraction(task_table=True)
    with logs.parse(logs.pick(Scope(dt=DAY)), extraction.fields([TASKS])) as (
        files,
        events,
    ):
        tasks_df = extraction.rows(TASKS, events, identify(files, events))
        actual = values(tasks_df, "task_id", "duration_ms")
    assert actual == [*sorted((n % 1500, n) for n in range(500, 2000)), (1500, 7)]
    assert max(partition_sizes) < 300


def test_salted_join_distributes_hot_key_without_sorting(spark):
    df = spark.range(4000, numPartitions=1).withColumn("key", F.least("id", F.lit(2)))
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c")], "key long, name string"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF | no_coalesce_conf):
        joined_df = salted_join(
            df, lookup_df, ["key"], F.nullif(F.col("id") % 200, F.lit(1))
        )
        assert values(joined_df) == values(df.join(lookup_df, "key"))
        assert get_max_partition_size(joined_df) < 1500
    assert re.search(r"\w+Join", get_physical_plan(joined_df))[0] == "ShuffledHashJoin"


def test_skew_aware_join_splits_hot_key_despite_adjacent_aggregation(spark):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(20_000))
    )
    small_partitions_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "40",
    }
    with settings(spark, DISABLE_AUTO_BROADCAST_CONF | small_partitions_conf):
        joined_df = skew_aware_join(df, df.groupBy("key").count(), ["key"])
        totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
        assert len(totals_df.collect()) == 20_001
    assert "skew=true" in get_physical_plan(totals_df)
