"""Helpers for writing small test tables and for reading and comparing results."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from afterglow.tables import Table

DAY = "2026-03-08"
NOON = datetime(2026, 3, 8, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DEFAULTS = {
    "cluster_name": "main",
    "dt": DAY,
    "app_id": "app",
    "create_time": NOON,
    "modification_time": NOON,
    "process_time": NOON,
    "length": 1,
}


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame for ``table``, filling omitted columns from ``_DEFAULTS`` or with null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[dict]]) -> Path:
    """Append the given rows to each table in ``data_dir`` as one Parquet file."""
    for table, rows in tables.items():
        table_path = data_dir / f"{table.name}.parquet"
        table_path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table, rows), table_path / f"{uuid.uuid4().hex}.parquet"
        )
    return data_dir


def read_rows(data_dir: Path, table: Table) -> list[dict]:
    """Return the rows of ``table``, or an empty list if it does not exist in ``data_dir``."""
    table_path = data_dir / f"{table.name}.parquet"
    return pq.read_table(table_path).to_pylist() if table_path.exists() else []


def run_sql(data_dir: Path, query: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the sorted rows as tuples, or as scalars if a single column is requested."""
    rows = sort_rows((df.select(*columns) if columns else df).collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return value is not None, (
            float(f"{value:.11g}") if isinstance(value, float) else value
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a tolerance."""

    def approx_if_float(value):
        return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == tuple(
            map(approx_if_float, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.types.items()}
    )
    return pa.Table.from_pylist([_DEFAULTS | row for row in rows], schema)
