"""Access to the warehouse and log sources configured in a settings file."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from afterglow.session import session_builder
from afterglow.settings import Settings
from afterglow.sources.folders import LogFolders
from afterglow.sources.logs import LogSource, LogTables
from afterglow.sources.tables import Source, has_table, read_table
from afterglow.tables import COLLECTED_TABLES, Table
from afterglow.warehouse.catalog import Warehouse


@dataclass
class Installation:
    """Report source that resolves each table to either the warehouse or the collected logs.

    The Spark session is created lazily, so an invalid command fails before allocating resources.
    """

    settings: Settings
    app_name: str

    @cached_property
    def spark(self) -> SparkSession:
        builder = session_builder(self.app_name).config(map=dict(self.settings.spark))
        if self.settings.warehouse.hive_metastore:
            builder = builder.enableHiveSupport()
        return builder.getOrCreate()

    @cached_property
    def warehouse(self) -> Warehouse:
        config = self.settings.warehouse
        return Warehouse(
            self.spark, config.database, config.location, self.settings.table_names
        )

    @property
    def collected(self) -> str:
        if self.settings.logs.collected is None:
            raise ValueError(
                "this needs the collected log tables; set [logs] collected"
            )
        return self.settings.logs.collected

    @property
    def logs(self) -> LogSource:
        """The cluster log directories if any are configured, otherwise the collected tables."""
        clusters = self.settings.clusters
        rules = self.settings.files
        if clusters:
            return LogFolders(self.spark, clusters, rules, self.settings.logs.scan_mode)
        return LogTables(self.spark, self.collected, rules)

    def has(self, table: Table) -> bool:
        return has_table(self.spark, self._home_of(table), table)

    def read(self, table: Table) -> DataFrame:
        return read_table(self.spark, self._home_of(table), table)

    def _home_of(self, table: Table) -> Source:
        return self.collected if table in COLLECTED_TABLES else self.warehouse
