"""Versioned catalog tables, updated by writing new Parquet files and then pointing the catalog at them.

Plain Parquet tables have no MERGE, and overwriting one in place destroys it if the job fails. So each write
goes to the next version folder under the table's path, and a single catalog statement switches over
once that folder is complete. In a partitioned table, unaffected partitions are not rewritten.
Earlier versions stay readable.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.merge import get_unmatched_rows, upsert
from starmart.operators.sizes import cluster_for_write
from starmart.schemas import INT, enforce_schema, build_schema, empty_frame
from starmart.sources.catalog import CatalogEntry
from starmart.sources.folders import Folder
from starmart.sources.scratch import temporary_folder, materialize_with_metrics

_VERSION_FILE = "_version.json"


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot.

    ``created_in`` is the version that created the table, or recreated it after a drop, and ``written_in`` is the
    last version that wrote data. ``partitions`` maps each partition to the version whose folder contains it.
    ``notes`` are committed atomically with the data, which lets a job record exactly which input it has processed.
    """

    number: int
    created_in: int
    written_in: int
    partitions: dict[int, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    dropped: bool = False


class VersionedTable:
    """A single-writer external Parquet table, optionally partitioned by an integer column.

    The folder is the source of truth. If a job fails before updating the catalog, or the session has a
    fresh in-memory catalog, the catalog is synced on the next access. If another job commits while a write
    is in progress, that write fails instead of overwriting the concurrent commit.
    """

    def __init__(
        self,
        name: str,
        folder: Folder,
        schema: StructType,
        partition_column: str | None = None,
    ):
        self.spark = folder.spark
        self.name = name
        self.folder = folder
        self.schema = schema
        self.partition_column = partition_column
        self._full_schema = (
            build_schema(schema, **{partition_column: INT})
            if partition_column
            else schema
        )
        self._entry = CatalogEntry(self.spark, name, partition_column)
        self._registered: Version | None = None

    def sync_catalog(self) -> Version | None:
        """Sync the catalog to the latest version in the folder and return that version."""
        latest_number = max(self._version_numbers(), default=None)
        if self._registered is None or self._registered.number != latest_number:
            catalog_number = self._number_in_catalog()
            if latest_number is None:
                return None
            self._register(self.version(latest_number), shown=catalog_number)
        return self._registered

    def current(self) -> Version | None:
        """Return the latest version, or None if the table was never created or has been dropped."""
        latest = self.sync_catalog()
        return None if latest is None or latest.dropped else latest

    def exists(self) -> bool:
        return self.current() is not None

    def version(self, number: int) -> Version:
        metadata = self._version_folder(number).read_json(_VERSION_FILE)
        partitions = {
            int(value): data_version
            for value, data_version in metadata.pop("partitions").items()
        }
        return Version(partitions=partitions, **metadata)

    def note(self, name: str, default: Any = None) -> Any:
        """Return the latest commit metadata value for ``name``, or ``default`` if there is none."""
        version = self.current()
        return version.notes.get(name, default) if version else default

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, or the given partitions, through the catalog. A missing table reads as empty."""
        df = (
            self.spark.table(self.name)
            if self.exists()
            else empty_frame(self.spark, self._full_schema)
        )
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_column).isin(list(partitions)))
        )

    def read_version(
        self, version: Version, partitions: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the table, or the given partitions, as of ``version``, regardless of later writes."""
        if self.partition_column is None:
            folders = [self._version_folder(version.written_in)]
        else:
            dirs = self._partition_folders(version)
            folders = [
                dirs[value]
                for value in sorted(
                    dirs if partitions is None else dirs.keys() & partitions
                )
            ]
        if not folders:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(folder.path for folder in folders)
        )

    def superseded_folders(self) -> list[Folder]:
        """Return version folders the table no longer references. They can be deleted once no query reads them."""
        latest = self.sync_catalog()
        in_use = (
            {latest.number, latest.written_in, *latest.partitions.values()}
            if latest
            else set()
        )
        return [
            self._version_folder(number)
            for number in self._version_numbers()
            if number not in in_use
        ]

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            with self.folder.staging() as staging:
                self._publish(staging, after=self.sync_catalog())

    def drop(self) -> None:
        """Drop the table if it exists. Its files are retained, but a table recreated here starts empty."""
        if current := self.current():
            with self.folder.staging() as staging:
                self._publish(staging, after=current, dropped=True)

    def annotate(self, **notes: Any) -> None:
        """Commit ``notes`` as metadata without changing the data, creating the table if needed."""
        self.create()
        current = self.current()
        if current.notes | notes != current.notes:
            self.restore(replace(current, notes=current.notes | notes))

    def restore(self, version: Version) -> None:
        """Restore the data and metadata of ``version``. No data is copied, so its files must still exist."""
        folders = [
            self._version_folder(version.written_in),
            *self._partition_folders(version).values(),
        ]
        if missing := [folder.path for folder in folders if not folder.exists()]:
            raise FileNotFoundError(
                f"version {version.number} of {self.name} needs {missing[0]}"
            )
        with self.folder.staging() as staging:
            self._store(
                staging, replace(version, number=self.sync_catalog().number + 1)
            )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with ``rows``, creating it if needed."""
        latest = self.sync_catalog()
        with self.folder.staging() as staging:
            self._write(rows, staging)
            self._publish(staging, after=latest, notes=notes)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        only: Collection[int] | None = None,
        **notes: Any,
    ) -> None:
        """Rewrite the table, or just the partitions in ``only``, by applying ``transform`` to the existing rows."""
        latest = self.sync_catalog()
        with self.folder.staging() as staging:
            self._write(transform(self.read(only)), staging)
            self._publish(staging, after=latest, replacing=only, notes=notes)

    def upsert(self, changes: DataFrame, keys: Sequence[str], **notes: Any) -> None:
        """Upsert ``changes`` on ``keys`` using null-safe equality, replacing all existing rows with a matching key.

        The key must determine a row's partition. The changes are staged first to identify the affected
        partitions, so only those partitions are read and rewritten.
        """
        if self.partition_column is None:
            self.update(lambda existing_df: upsert(existing_df, changes, keys), **notes)
            return
        latest = self.sync_catalog()
        with self.folder.staging() as staging:
            self._write(changes, staging)
            affected_partitions = self._partitions_in(staging)
            if latest and latest.partitions.keys() & affected_partitions:
                staged_df = self.spark.read.schema(self._full_schema).parquet(
                    staging.path
                )
                self._write(
                    get_unmatched_rows(self.read(affected_partitions), staged_df, keys),
                    staging,
                )
            self._publish(
                staging, after=latest, replacing=affected_partitions, notes=notes
            )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes: Any,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``merge_fn(existing_df, changes)``.

        If the table does not exist, it is created directly from ``changes``.
        """
        if not self.exists():
            self.replace(changes, **notes)
            return
        with temporary_folder(self.spark, "changes") as folder:
            changes, stats = materialize_with_metrics(
                changes, folder, touched=f"collect_set({self.partition_column})"
            )
            self.update(
                lambda existing_df: merge_fn(existing_df, changes),
                stats["touched"],
                **notes,
            )

    def _write(self, rows: DataFrame, staging: Folder) -> None:
        rows = enforce_schema(rows, self._full_schema, self.name)
        if self.partition_column:
            rows = cluster_for_write(rows, self.partition_column)
        rows.write.parquet(
            staging.path, mode="append", partitionBy=self.partition_column
        )

    def _publish(
        self,
        staging: Folder,
        after: Version | None,
        replacing: Collection[int] | None = None,
        notes: dict[str, Any] | None = None,
        dropped: bool = False,
    ) -> None:
        """Commit ``staging`` as the next version, overwriting the partitions in ``replacing`` (all if None)."""
        number = after.number + 1 if after else 1
        is_new = after is None or after.dropped
        base = (
            Version(number, created_in=number, written_in=number) if is_new else after
        )
        replaced = base.partitions if replacing is None else replacing
        retained = {
            value: data_version
            for value, data_version in base.partitions.items()
            if value not in replaced
        }
        staged = dict.fromkeys(self._partitions_in(staging), number)
        if conflicts := retained.keys() & staged:
            raise ValueError(
                f"rows for {self.name} fall into partitions not being replaced: {conflicts}"
            )
        notes = base.notes | (notes or {})
        self._store(
            staging,
            Version(number, base.created_in, number, retained | staged, notes, dropped),
        )

    def _store(self, staging: Folder, version: Version) -> None:
        staging.write_json(_VERSION_FILE, asdict(version))
        staging.move_to(self._version_folder(version.number))
        previous = self._registered
        self._register(
            version,
            shown=previous.written_in if previous and not previous.dropped else None,
        )

    def _number_in_catalog(self) -> int | None:
        """Return the version number in the catalog. Raise if the name belongs to a table stored elsewhere."""
        location = self._entry.location()
        if location is None:
            return None
        parent, _, number = location.rpartition("/v")
        if not parent or Folder(self.spark, parent).path != self.folder.path:
            raise ValueError(
                f"the catalog already has a {self.name} that is not kept in {self.folder.path}"
            )
        return int(number)

    def _register(self, version: Version, shown: int | None) -> None:
        """Point the catalog at ``version``, unless its current version, ``shown``, already has the same data."""
        if version.dropped:
            self._entry.drop()
        elif shown != version.written_in:
            folder = self._version_folder(version.written_in)
            self._entry.show(
                self._full_schema, folder, self._partition_folders(version)
            )
        self._registered = version

    def _version_numbers(self) -> list[int]:
        return [
            number for number in map(int, self.folder.names_after("v")) if number > 0
        ]

    def _version_folder(self, number: int) -> Folder:
        return self.folder / f"v{number:08d}"

    def _partitions_in(self, folder: Folder) -> list[int]:
        values = (
            folder.names_after(f"{self.partition_column}=")
            if self.partition_column
            else []
        )
        return [int(value) for value in values]

    def _partition_folders(self, version: Version) -> dict[int, Folder]:
        return {
            value: self._version_folder(data_version)
            / f"{self.partition_column}={value}"
            for value, data_version in version.partitions.items()
        }
