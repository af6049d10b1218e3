"""The warehouse: a database of Snappy Parquet tables, partitioned by day."""

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterglow import scratch, storage
from afterglow.functions.columns import fill_null
from afterglow.functions.dates import as_instant, validate_date, in_utc, now
from afterglow.operators.joins import skew_aware_join, prune_by_keys
from afterglow.sources.tables import table_path
from afterglow.tables import DAY_KEY, Table
from afterglow.warehouse.layout import arranged_in_files, count_rows_per_day
from afterglow.warehouse.views import View

LOCK_WAIT_SECONDS = 3600

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class Warehouse:
    """Manages the tables of one catalog database, creating each on first write.

    With a ``location``, table data is stored in ``<location>/<name>.parquet``. Reports can read
    that directory without a catalog, and a session without a metastore recovers its tables from
    it. ``table_names`` overrides table and view names in the catalog.

    Parquet tables have no transactions, so writes are serialized: each writer holds a table lock,
    kept in warehouse storage, for its entire read-modify-write cycle. A writer that cannot acquire
    the lock within ``lock_wait_seconds`` times out without writing. Timestamps are stored as
    instants for Hive compatibility, but are accepted and returned as timezone-naive UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | PathLike | None = None,
        table_names: Mapping[str, str] | None = None,
        lock_wait_seconds: float = LOCK_WAIT_SECONDS,
    ):
        self.spark = spark
        self.database = database
        self.location = storage.qualify_path(spark, str(location)) if location else None
        self._table_names = dict(table_names or {})
        self._lock_wait_seconds = lock_wait_seconds
        self._created: set[Table] = set()
        for name in (database, *self._table_names.values()):
            if not re.fullmatch(r"\w+", name, re.ASCII):
                raise ValueError(f"{name!r} cannot name a database or table")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose files last only as long as the Spark application."""
        location = scratch.new_scratch_path(spark, "warehouse")
        return cls(spark, f"afterglow_trial_{uuid.uuid4().hex[:12]}", location)

    def name_of(self, relation: Table | View) -> str:
        return (
            f"`{self.database}`.`{self._table_names.get(relation.name, relation.name)}`"
        )

    def create(self, table: Table) -> None:
        """Create ``table`` unless it exists, registering any partitions already in storage."""
        if self._is_registered(table):
            return
        location_clause = "LOCATION :folder" if self.location else ""
        self._create_database()
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({table.stored_ddl})
            USING parquet OPTIONS (compression 'snappy', partitionOverwriteMode 'dynamic')
            PARTITIONED BY (dt) {location_clause} COMMENT :comment""",
            {"folder": self._folder(table), "comment": table.comment},
        )
        self._created.add(table)
        self._adopt_days(table)

    def create_view(self, view: View) -> None:
        self.create(view.table)
        query = view.definition(self.name_of(view.table))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name_of(view)} AS {query}")

    def has(self, table: Table) -> bool:
        return self._is_registered(table) or self._has_folder(table)

    def read(self, table: Table) -> DataFrame:
        """Refresh and read ``table``, including data written by other sessions."""
        self._adopt_days(table)
        self.spark.catalog.refreshTable(self.name_of(table))
        return _conform_to_schema(self.spark.table(self.name_of(table)), table)

    def read_days(self, table: Table, days: Iterable[str]) -> DataFrame:
        return self.read(table).filter(F.col("dt").isin(sorted(days)))

    def days(self, table: Table) -> set[str]:
        """Return the table's partition dates from the catalog."""
        self.create(table)
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name_of(table)}").collect()
        return {partition.removeprefix("dt=") for (partition,) in partitions}

    def append(self, table: Table, rows: DataFrame) -> None:
        row_counts = count_rows_per_day(rows)
        with self._writing(table):
            self._insert(table, rows, row_counts, overwrite=False)

    def replace_days(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the date partitions present in ``rows``, leaving all others unchanged.

        ``rows`` is evaluated twice, to count and then to write, so materialize expensive inputs.
        """
        self.rewrite_days(table, lambda: (rows, count_rows_per_day(rows)))

    def rewrite_days(
        self,
        table: Table,
        build_rows: Callable[[], tuple[DataFrame, Mapping[str, int]]],
        newest_only: bool = False,
    ) -> None:
        """Like :meth:`replace_days`, using the rows and per-day row counts from ``build_rows``.

        The callback may read the target table: it runs under the write lock, and old files are
        deleted only once the new ones are complete. With ``newest_only``, only the latest row per
        key is written, and the counts refer to distinct keys.
        """
        with self._writing(table):
            self._insert(table, *build_rows(), overwrite=True, newest_only=newest_only)

    def upsert(
        self, table: Table, rows: DataFrame, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with a matching key and keeping the rest.

        Only partitions that receive rows are rewritten. A ``key`` coarser than the table's replaces
        whole groups of rows. Returns a materialized copy of ``rows`` with their ``create_time``.
        """
        incoming_df = _materialize_with_create_time(rows, table)
        with self._writing(table):
            self._merge(
                table, incoming_df, count_rows_per_day(incoming_df), key or table.key
            )
        return incoming_df

    def add(self, table: Table, rows: DataFrame) -> DataFrame:
        """Like :meth:`upsert`, but append to partitions that have no key conflicts.

        This suits many small writes to one partition, followed by a single compaction.
        """
        incoming_df = _materialize_with_create_time(rows, table)
        row_counts = count_rows_per_day(incoming_df)
        upsert_counts = {}
        with self._writing(table):
            if existing_days := self.days(table) & set(row_counts):
                id_columns = [name for name in table.key if name not in DAY_KEY]
                existing_df = prune_by_keys(
                    self.read_days(table, existing_days), incoming_df, *id_columns
                )
                matched_df = skew_aware_join(
                    existing_df, incoming_df, table.key, "left_semi"
                )
                upsert_counts = {
                    day: row_counts.pop(day) for day in count_rows_per_day(matched_df)
                }
            self._merge(
                table,
                incoming_df.filter(F.col("dt").isin(list(upsert_counts))),
                upsert_counts,
                table.key,
            )
            append_df = incoming_df.filter(F.col("dt").isin(list(row_counts)))
            self._insert(table, append_df, row_counts, overwrite=False)
        return incoming_df

    def replace_where(
        self, table: Table, rows: DataFrame, condition: Column
    ) -> DataFrame:
        """Like :meth:`upsert`, but replace all rows matching ``condition``, regardless of key."""
        incoming_df = _materialize_with_create_time(rows, table)
        merged_df = _conform_to_schema(incoming_df, table)
        row_counts = Counter(count_rows_per_day(incoming_df))
        affected_days = set(row_counts)
        with self._writing(table):
            if self.has(table):
                affected_days.update(
                    count_rows_per_day(self.read(table).filter(condition))
                )
                retained_df = self.read_days(table, affected_days).filter(
                    ~fill_null(condition, False)
                )
                merged_df = merged_df.unionByName(retained_df)
                row_counts.update(count_rows_per_day(retained_df))
            self._insert(table, merged_df, row_counts, overwrite=True)
            for empty_day in affected_days - set(row_counts):
                self._drop(table, empty_day)
        return incoming_df

    def drop_day(self, table: Table, day: str) -> None:
        """Drop one partition. This is a no-op if the partition or table does not exist."""
        validate_date(day)
        if self.has(table):
            with self._writing(table):
                if day in self.days(table):
                    self._drop(table, day)

    @contextmanager
    def _writing(self, table: Table) -> Iterator[None]:
        if self.location is None:
            self._create_database()
        root_dir = (
            self.location or self.spark.catalog.getDatabase(self.database).locationUri
        )
        with storage.lock(
            self.spark, f"{root_dir}/_locks/{table.name}", self._lock_wait_seconds
        ):
            self._adopt_days(table)
            yield

    def _create_database(self) -> None:
        location_clause = "LOCATION :folder" if self.location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}",
            {"folder": self.location},
        )

    def _adopt_days(self, table: Table) -> None:
        """Register partitions written by sessions that use a different catalog."""
        names = (
            storage.list_directory(self.spark, self._folder(table))
            if self.location
            else []
        )
        stored_days = {
            name.removeprefix("dt=") for name in names if name.startswith("dt=")
        }
        unregistered_days = stored_days and stored_days - self.days(table)
        partition_specs = [
            f"PARTITION (dt = '{validate_date(day)}')"
            for day in sorted(unregistered_days)
            if storage.list_directory(self.spark, f"{self._folder(table)}/dt={day}")
        ]
        if partition_specs:
            partitions_sql = " ".join(partition_specs)
            self.spark.sql(
                f"ALTER TABLE {self.name_of(table)} ADD IF NOT EXISTS {partitions_sql}"
            )

    def _merge(
        self,
        table: Table,
        rows: DataFrame,
        row_counts: Mapping[str, int],
        key: Sequence[str],
    ) -> None:
        merged_df = _conform_to_schema(rows, table)
        row_counts = Counter(row_counts)
        if existing_days := self.days(table) & set(row_counts):
            keys_df = rows.select(*key).distinct()
            retained_df = skew_aware_join(
                self.read_days(table, existing_days), keys_df, key, "left_anti"
            )
            merged_df = merged_df.unionByName(retained_df)
            row_counts.update(count_rows_per_day(retained_df))
        self._insert(table, merged_df, row_counts, overwrite=True)

    def _drop(self, table: Table, day: str) -> None:
        name = self.name_of(table)
        partition = f"PARTITION (dt = '{validate_date(day)}')"
        nulls = ", ".join("NULL" for column in table.columns if column != "dt")
        # Truncate first: external tables keep dropped data, which a later load could re-register.
        self.spark.sql(
            f"INSERT OVERWRITE {name} {partition} SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {partition}")

    def _insert(
        self,
        table: Table,
        rows: DataFrame,
        row_counts: Mapping[str, int],
        overwrite: bool,
        newest_only: bool = False,
    ) -> None:
        self.create(table)
        if not row_counts:
            return
        if overwrite:
            self._require_dynamic_overwrite(table)
        rows = _conform_to_schema(rows, table, stored=True)
        output_df = arranged_in_files(rows, table, row_counts, newest_only)
        if table not in self._created:
            # insertInto is positional, and a table created elsewhere may order columns differently.
            output_df = output_df.select(*self.spark.table(self.name_of(table)).columns)
        output_df.write.insertInto(self.name_of(table), overwrite)

    def _require_dynamic_overwrite(self, table: Table) -> None:
        """Require dynamic partition overwrite, since static mode would truncate the whole table."""
        if (
            table in self._created
            or self.spark.conf.get(_OVERWRITE_MODE).lower() == "dynamic"
        ):
            return
        metadata = self.spark.sql(f"DESCRIBE EXTENDED {self.name_of(table)}").collect()
        if not any(
            "partitionoverwritemode=dynamic" in row.data_type.lower()
            for row in metadata
        ):
            raise ValueError(
                f"writing {self.name_of(table)} needs {_OVERWRITE_MODE}=dynamic"
            )

    def _is_registered(self, table: Table) -> bool:
        return table in self._created or self.spark.catalog.tableExists(
            self.name_of(table)
        )

    def _folder(self, table: Table) -> str | None:
        return table_path(self.location, table) if self.location else None

    def _has_folder(self, table: Table) -> bool:
        return self.location is not None and storage.is_directory(
            self.spark, self._folder(table)
        )


def _materialize_with_create_time(rows: DataFrame, table: Table) -> DataFrame:
    return scratch.materialize(rows.withColumn("create_time", now()), table.name)


def _conform_to_schema(
    rows: DataFrame, table: Table, stored: bool = False
) -> DataFrame:
    """Select by name, reorder and cast to the table schema, using storage types if ``stored``."""
    if missing := set(table.columns) - set(rows.columns):
        raise ValueError(f"rows for {table.name} lack the columns {sorted(missing)}")
    source_type, convert = (
        ("timestamp_ntz", as_instant) if stored else ("timestamp", in_utc)
    )
    converted = {
        name: convert(name) for name, dtype in rows.dtypes if dtype == source_type
    }
    schema = StructType.fromDDL(table.stored_ddl if stored else table.ddl)
    return rows.withColumns(converted).to(schema)
