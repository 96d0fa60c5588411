"""Parquet tables partitioned by load id, used for the source, bronze, silver and quarantine tables."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from starmart.operators.sizes import fits_memory, get_max_rows_per_file
from starmart.schemas import (
    TEXT,
    enforce_schema,
    build_schema,
    empty_frame,
    get_undeclared_fields,
)
from starmart.sources.folders import Folder

LOAD_ID = "load_id"
_PREFIX = f"{LOAD_ID}="
_METADATA_FILE = "_load.json"
_COMPRESSION = "snappy"
_COLUMNS = "_columns"
_REVISED = "_revised"
_WITHDRAWN = "_withdrawn"


class LoadFolder:
    """A Parquet folder with one ``load_id=<name>`` partition per load.

    Loads are committed atomically, so the partitions record which loads are complete and reruns with the same
    load id are idempotent. Withdrawn or replaced loads are archived under ``_withdrawn``.

    ``keeps_extra_columns`` enables schema evolution: undeclared columns are stored too. Each keeps the type it
    was first seen with, and is null in loads that lack it.
    """

    def __init__(
        self, folder: Folder, schema: StructType, keeps_extra_columns: bool = False
    ):
        self.folder = folder
        self.schema = schema
        self.keeps_extra_columns = keeps_extra_columns

    def load_ids(self) -> list[str]:
        self._finish_revisions()
        return self.folder.names_after(_PREFIX)

    def has(self, load_id: str) -> bool:
        self._finish_revisions()
        return (self.folder / _partition_name(load_id)).exists()

    def was_withdrawn(self, load_id: str) -> bool:
        return (
            self.folder / _WITHDRAWN / _partition_name(load_id)
        ).exists() and not self.has(load_id)

    def extra_columns(self) -> list[StructField]:
        """Return the columns added by schema evolution, in first-seen order."""
        schemas_dir = self.folder / _COLUMNS
        versions = schemas_dir.names_after("first-") if self.keeps_extra_columns else []
        return (
            StructType.fromJson(
                (schemas_dir / f"first-{versions[-1]}").read_json("schema.json")
            ).fields
            if versions
            else []
        )

    def read(self, load_ids: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default, including the ``load_id`` column.

        The declared schema is applied on read, so columns missing from older files are null.
        """
        self._finish_revisions()
        spark = self.folder.spark
        base_path = self.folder.path
        if load_ids is None:
            paths = [base_path] if self.folder.exists() else []
        else:
            paths = [f"{base_path}/{_partition_name(load_id)}" for load_id in load_ids]
        schema = build_schema(self.schema, self.extra_columns(), **{LOAD_ID: TEXT})
        if not paths:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)

    def add(
        self,
        load_id: str,
        rows: DataFrame | None,
        note: dict[str, Any] | None = None,
        row_count: int | None = None,
    ) -> bool:
        """Write ``rows``, if any, and the metadata in ``note`` as one load. Return False if it already exists.

        If ``row_count`` is given, a small load is split into enough files to be read in parallel.
        """
        if self.has(load_id):
            return False
        with self.folder.publishing(_partition_name(load_id)) as staging_dir:
            self._write(rows, staging_dir, note, row_count)
        return True

    def add_written(self, load_id: str, staged_dir: Folder) -> bool:
        """Commit a folder of staged files as one load. A missing folder produces an empty load."""
        if self.has(load_id):
            return False
        staged_dir.create()
        staged_dir.move_to(self.folder / _partition_name(load_id))
        return True

    def add_each(self, rows: DataFrame, expected: Sequence[str] = ()) -> list[str]:
        """Write ``rows`` partitioned by ``load_id`` in a single job and return the ids of the loads added.

        An ``expected`` load with no rows gets an empty partition, so that it counts as complete.
        """
        if len(expected) == 1:
            # For a single load, avoid the sort that a partitioned write requires.
            return list(expected) if self.add(expected[0], rows) else []
        if not fits_memory(rows):
            # Each task sorts its entire output, so rebalance large inputs first.
            rows = rows.hint("rebalance", LOAD_ID)
        writer = self._conformed(rows, **{LOAD_ID: TEXT}).write
        with self.folder.staging() as staging_dir:
            writer.parquet(
                staging_dir.path, partitionBy=LOAD_ID, compression=_COMPRESSION
            )
            staged_ids = set(staging_dir.names_after(_PREFIX))
            new_ids = sorted(staged_ids.union(expected).difference(self.load_ids()))
            for load_id in new_ids:
                partition_dir = staging_dir / _partition_name(load_id)
                if load_id not in staged_ids:
                    partition_dir.create()
                partition_dir.move_to(self.folder / _partition_name(load_id))
        return new_ids

    def note(self, load_id: str) -> dict[str, Any]:
        """Return the metadata stored with a load."""
        return (self.folder / _partition_name(load_id)).read_json(_METADATA_FILE)

    def withdraw(self, load_id: str) -> None:
        """Soft-delete a load, if it exists, by archiving its files."""
        partition_dir = self.folder / _partition_name(load_id)
        archive_dir = self.folder / _WITHDRAWN / _partition_name(load_id)
        if partition_dir.exists():
            archive_dir.create()
            partition_dir.move_to(archive_dir.unique("files"))

    def revise(self, load_id: str, rows: DataFrame) -> None:
        """Replace a load's data, preserving its metadata. ``rows`` may be derived from the load itself."""
        has_metadata = (
            self.folder / _partition_name(load_id) / _METADATA_FILE
        ).exists()
        with (self.folder / _REVISED).publishing(
            _partition_name(load_id)
        ) as staging_dir:
            self._write(rows, staging_dir, self.note(load_id) if has_metadata else None)
        self._finish_revisions()

    def _finish_revisions(self) -> None:
        """Complete pending partition swaps before each access, since a job may fail between a swap's two renames."""
        for load_id in (self.folder / _REVISED).names_after(_PREFIX):
            self.withdraw(load_id)
            (self.folder / _REVISED / _partition_name(load_id)).move_to(
                self.folder / _partition_name(load_id)
            )

    def _write(
        self,
        rows: DataFrame | None,
        staging_dir: Folder,
        note: dict[str, Any] | None,
        row_count: int | None = None,
    ) -> None:
        staging_dir.create()
        if rows is not None:
            options = (
                {"maxRecordsPerFile": get_max_rows_per_file(row_count)}
                if row_count
                else {}
            )
            self._conformed(rows).write.options(**options).parquet(
                staging_dir.path, "append", compression=_COMPRESSION
            )
        if note is not None:
            staging_dir.write_json(_METADATA_FILE, note)

    def _conformed(self, rows: DataFrame, **additional_columns: DataType) -> DataFrame:
        """Conform ``rows`` to the table schema, registering any new columns before data is written."""
        undeclared_fields = (
            get_undeclared_fields(rows, *self.schema.names, LOAD_ID)
            if self.keeps_extra_columns
            else []
        )
        known_fields = (
            {field.name.lower(): field for field in self.extra_columns()}
            if undeclared_fields
            else {}
        )
        extra_fields = [
            known_fields.get(field.name.lower(), field) for field in undeclared_fields
        ]
        conformed_df = enforce_schema(
            rows,
            build_schema(self.schema, extra_fields, **additional_columns),
            self.folder.path,
        )
        if new_fields := [
            field
            for field in undeclared_fields
            if field.name.lower() not in known_fields
        ]:
            extra_schema = StructType([*known_fields.values(), *new_fields])
            with (self.folder / _COLUMNS).publishing(
                f"first-{len(extra_schema):05d}"
            ) as staging_dir:
                staging_dir.write_json("schema.json", extra_schema.jsonValue())
        return conformed_df


class LoadJournal:
    """Assigns sequence numbers to loads in first-seen order, so progress can be tracked as a single offset."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def numbered(self, load_ids: Collection[str]) -> dict[str, int]:
        """Map the given load ids to sequence numbers, in sequence order. Each new id is recorded as an empty file."""
        entries = (name.split("-", 1) for name in self.folder.names_after("entry-"))
        sequence_numbers = {load_id: int(number) for number, load_id in entries}
        for load_id in sorted(set(load_ids) - sequence_numbers.keys()):
            sequence_numbers[load_id] = len(sequence_numbers) + 1
            self.folder.write_bytes(
                f"entry-{sequence_numbers[load_id]:012d}-{load_id}", b""
            )
        return {
            load_id: number
            for load_id, number in sequence_numbers.items()
            if load_id in load_ids
        }


def _partition_name(load_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", load_id):
        raise ValueError(
            f"load id {load_id!r} may only hold letters, digits, '_', '.' and '-'"
        )
    return _PREFIX + load_id
