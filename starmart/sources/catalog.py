"""DDL helpers for registering external Parquet tables in the session catalog and updating their locations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmart.sources.folders import Folder


def create_schema(spark: SparkSession, name: str, folder: Folder) -> None:
    """Create a catalog schema at ``folder`` unless it exists."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_path(folder)}")


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry for an external table. All operations are metadata-only and leave data files untouched.

    Each partition location update needs its own statement, so partitioned tables use a blue-green swap: a view
    points to one of two backing tables, the inactive one is rebuilt, and a single statement repoints the view.
    """

    spark: SparkSession
    name: str
    partition_column: str | None = None

    def location(self) -> str | None:
        """Return the table location, '' for a view not managed by this class, or None if there is no entry."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self._details()
        active_table = self._side_shown(details)
        return (
            CatalogEntry(self.spark, active_table).location()
            if active_table
            else details.get("Location", "")
        )

    def show(
        self, schema: StructType, folder: Folder, partitions: Mapping[int, Folder]
    ) -> None:
        """Atomically point the entry at ``folder`` or its ``partitions``, creating the entry if needed."""
        exists = self.spark.catalog.tableExists(self.name)
        if not self.partition_column:
            set_location_sql = (
                f"ALTER TABLE {self.name} SET LOCATION {_quote_path(folder)}"
            )
            self.spark.sql(
                set_location_sql
                if exists
                else self._creation(self.name, schema, folder)
            )
            return
        active_table = self._side_shown(self._details()) if exists else None
        inactive_table = next(table for table in self._sides if table != active_table)
        if self.spark.catalog.tableExists(inactive_table):
            self.spark.sql(f"DROP TABLE {inactive_table}")
        self.spark.sql(self._creation(inactive_table, schema, folder))
        specs = (
            f"PARTITION ({self.partition_column} = {n}) LOCATION {_quote_path(loc)}"
            for n, loc in partitions.items()
        )
        if partitions:
            self.spark.sql(f"ALTER TABLE {inactive_table} ADD {' '.join(specs)}")
        self.spark.sql(
            f"{'ALTER' if exists else 'CREATE'} VIEW {self.name} AS SELECT * FROM {inactive_table}"
        )

    def drop(self) -> None:
        self.spark.sql(
            f"DROP {'VIEW' if self.partition_column else 'TABLE'} IF EXISTS {self.name}"
        )
        for table in self._sides:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    @property
    def _sides(self) -> list[str]:
        return (
            [f"{self.name}__{suffix}" for suffix in "ab"]
            if self.partition_column
            else []
        )

    def _side_shown(self, details: Mapping[str, str]) -> str | None:
        return next(
            (
                table
                for table in self._sides
                if details.get("View Text") == f"SELECT * FROM {table}"
            ),
            None,
        )

    def _details(self) -> dict[str, str]:
        return {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }

    def _creation(self, name: str, schema: StructType, folder: Folder) -> str:
        columns = ", ".join(
            f"{column.name} {column.dataType.simpleString()}" for column in schema
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition_column})" if self.partition_column else ""
        )
        return f"CREATE TABLE {name} ({columns}) USING parquet {partition_clause} LOCATION {_quote_path(folder)}"


def _quote_path(folder: Folder) -> str:
    """Return the folder's path as an escaped SQL string literal."""
    return "'" + folder.path.replace("\\", "\\\\").replace("'", "\\'") + "'"
