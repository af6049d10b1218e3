from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from afterglow.plans.migration import (
    SCRIPT_NAME,
    MigrationFailedError,
    migrate_warehouse_for_hive,
)
from afterglow.sources.tables import read_table
from afterglow.tables import APP_LOGS, HISTORY_TABLES, JOBS, WAREHOUSE_TABLES
from afterglow.warehouse import catalog
from tests.support.tables import DAY, create_dataframe, values, write_tables

# This timestamp falls in a daylight saving time gap in the session time zone.
WRITE_TIMESTAMP = datetime(2026, 3, 8, 2, 30, 0, 123_456)


@pytest.fixture
def source(tmp_path):
    jobs = [{"job_id": 1, "status": "", "create_time": WRITE_TIMESTAMP}] * 2
    return write_tables(
        tmp_path / "source", dict.fromkeys(HISTORY_TABLES, []) | {JOBS: jobs}
    )


def test_all_column_types_are_hive_compatible(spark, warehouse):
    for table in (*WAREHOUSE_TABLES, APP_LOGS):
        warehouse.create(table)
        data_types = {
            data_type for _, data_type in spark.table(warehouse.name_of(table)).dtypes
        }
        assert data_types <= {"string", "int", "bigint", "double", "timestamp"}


def test_preserves_timestamps_across_reruns_and_upserts(
    spark, tmp_path, source, warehouse
):
    first_run, second_run = (
        migrate_warehouse_for_hive(spark, source, warehouse=warehouse).collect()
        for _ in range(2)
    )
    epoch_micros = round(WRITE_TIMESTAMP.replace(tzinfo=UTC).timestamp() * 1e6)
    assert first_run == second_run and first_run[0][3:] == (
        2,
        8,
        epoch_micros,
        epoch_micros,
    )

    warehouse.upsert(JOBS, create_dataframe(spark, JOBS, [{"job_id": 2}]))
    (parquet_path,) = tmp_path.glob("warehouse/*/*/*.parquet")
    assert pq.read_metadata(parquet_path).schema.column(8).physical_type == "INT96"
    assert (
        pq.ParquetFile(parquet_path).read()["create_time"][0].as_py() == WRITE_TIMESTAMP
    )
    for table_source in (warehouse, warehouse.location):
        assert (
            values(read_table(spark, table_source, JOBS), "create_time")[:2]
            == [WRITE_TIMESTAMP] * 2
        )

    script = (tmp_path / "warehouse" / SCRIPT_NAME).read_text()
    assert (
        script.count("CREATE EXTERNAL TABLE") == 7
        and "`create_time` TIMESTAMP)" in script
    )
    assert f"LOCATION '{warehouse.location}/spark_jobs.parquet'" in script
    assert f"ADD IF NOT EXISTS\nPARTITION (`dt` = '{DAY}');" in script


def test_migration_fails_on_data_mismatch(spark, source, monkeypatch):
    def corrupt_status(df, *_):
        return df.withColumn("status", F.lit("spoilt on purpose"))

    monkeypatch.setattr(catalog, "arranged_in_files", corrupt_status)
    with pytest.raises(MigrationFailedError, match=DAY):
        migrate_warehouse_for_hive(spark, source)
