"""Storage layout of a mart's layers, and setup of its catalog schemas and tables."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart import schemas
from starmart.operators.star import join_dimensions
from starmart.schemas import DIMENSIONS, INT, Dimension, build_schema
from starmart.sources.catalog import create_schema
from starmart.sources.folders import Folder
from starmart.sources.loads import LoadFolder, LoadJournal
from starmart.sources.mark import WatermarkStore, WatermarkTable
from starmart.sources.scratch import scratch_folder
from starmart.sources.tables import VersionedTable

DATE_GROUP = "date_group"

_GENERATION_PREFIX = "generation-"
_STORED_SILVER_SCHEMA = build_schema(schemas.SILVER, run_no=INT)


class Mart:
    """The storage locations of a mart. All state is persisted, so a new instance can resume any earlier run.

    All data is stored under ``root`` unless a layer's path is overridden. The catalog schemas are
    ``<schema_prefix>silver`` and ``<schema_prefix>gold``. ``days_per_partition`` overrides the number of
    new date codes per fact partition, which is otherwise derived from the load size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "",
        *,
        bronze_path: str | None = None,
        silver_path: str | None = None,
        gold_path: str | None = None,
        days_per_partition: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.schema_prefix = schema_prefix
        self.days_per_partition = days_per_partition
        self.silver_root = self._layer("silver", silver_path)
        self.gold_root = self._layer("gold", gold_path)

        self.source = LoadFolder(self.root / "source", schemas.INGESTED_SALES)
        self.refused_lines = LoadFolder(
            self.root / "quarantine" / "refused_lines", schemas.REJECTED_LINES
        )
        self.invalid_dates = LoadFolder(
            self.root / "quarantine" / "invalid_dates", schemas.SALES
        )
        self.bronze = LoadFolder(
            self._layer("bronze", bronze_path), schemas.SALES, keeps_extra_columns=True
        )
        self.mark: WatermarkStore = WatermarkTable(self.root / "state" / "load_mark")
        self.journal = LoadJournal(self.root / "state" / "journal")
        self.dimensions = {
            dim: self.gold_table(dim.table, dim.stored_schema) for dim in DIMENSIONS
        }
        self.fact = self.gold_table("fact", schemas.FACT, DATE_GROUP)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Mart:
        """Return a new, empty mart in the shared checkpoint folder, with its own catalog schemas."""
        return cls(
            spark,
            scratch_folder(spark, "mart").path,
            f"scratch_{uuid.uuid4().hex[:12]}_",
        )

    def with_mark(self, watermark_store: WatermarkStore) -> Mart:
        """Return a copy of this mart that uses another watermark store, such as the source database."""
        mart = copy.copy(self)
        mart.mark = watermark_store
        return mart

    def origin(self) -> dict[str, Any] | None:
        """Where the mart is loaded from, as last given to ``record_origin``; None before that."""
        origin_folder = self.root / "state" / "origin"
        versions = origin_folder.names_after("no-")
        return (
            (origin_folder / f"no-{versions[-1]}").read_json("origin.json")
            if versions
            else None
        )

    def record_origin(self, origin: dict[str, Any]) -> None:
        origin_folder = self.root / "state" / "origin"
        if origin != self.origin():
            with origin_folder.publishing(
                f"no-{len(origin_folder.names_after('no-')) + 1:06d}"
            ) as staging:
                staging.write_json("origin.json", origin)

    @property
    def silver(self) -> LoadFolder:
        """The current silver folder. Each compaction creates a new generation."""
        return self.silver_at(self.silver_root / self.silver_generation())

    def silver_generation(self, ahead: int = 0) -> str:
        """Return the folder name of the current silver generation, offset by ``ahead`` generations."""
        generations = self.silver_root.names_after(_GENERATION_PREFIX)
        return f"{_GENERATION_PREFIX}{(int(generations[-1]) if generations else 1) + ahead:04d}"

    @staticmethod
    def silver_at(folder: Folder) -> LoadFolder:
        return LoadFolder(folder, _STORED_SILVER_SCHEMA, keeps_extra_columns=True)

    def gold_table(
        self, name: str, schema: StructType, partition_column: str | None = None
    ) -> VersionedTable:
        """Return a handle to a table in the gold schema, stored at its own path."""
        return VersionedTable(
            f"{self.schema_prefix}gold.{name}",
            self.gold_root / name,
            schema,
            partition_column,
        )

    def set_up(
        self, create: Sequence[Dimension] = (), drop: Sequence[Dimension] = ()
    ) -> Mart:
        """Create both schemas and the ``create`` dimensions if missing; drop the ``drop`` dimensions if they exist."""
        create_schema(self.spark, f"{self.schema_prefix}silver", self.silver_root)
        create_schema(self.spark, f"{self.schema_prefix}gold", self.gold_root)
        for dimension in create:
            self.dimensions[dimension].create()
        for dimension in drop:
            self.dimensions[dimension].drop()
        return self

    def gold_tables(self) -> dict[str, VersionedTable]:
        """Return the four dimension tables and the fact table, keyed by unqualified table name."""
        return {
            dimension.table: table for dimension, table in self.dimensions.items()
        } | {"fact": self.fact}

    def superseded_folders(self) -> list[Folder]:
        """List the old silver generations and gold table versions that are no longer referenced."""
        generations = [
            self.silver_root / f"{_GENERATION_PREFIX}{n}"
            for n in self.silver_root.names_after(_GENERATION_PREFIX)
        ]
        versions = [
            folder
            for table in self.gold_tables().values()
            for folder in table.superseded_folders()
        ]
        return generations[:-1] + versions

    def read_dimensions(self) -> dict[Dimension, DataFrame]:
        return {dimension: table.read() for dimension, table in self.dimensions.items()}

    def read_fact(self) -> DataFrame:
        return self.fact.read().drop(DATE_GROUP)

    def read_star(self) -> DataFrame:
        """Read the fact table with each surrogate key replaced by its member's business key and attribute."""
        return join_dimensions(self.read_fact(), self.read_dimensions())

    def _layer(self, name: str, path: str | None) -> Folder:
        return Folder(self.spark, path) if path else self.root / name
