"""Storage for the high watermark: the maximum date code that has been loaded into bronze."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import functions as F

from starmart.schemas import BIGINT, INT, LOAD_WATERMARK, build_schema
from starmart.sources.folders import Folder

_SCHEMA = build_schema(LOAD_WATERMARK, rows_covered=BIGINT, last_delivery=INT)
_PERIOD_PREFIX = "period="


@dataclass(frozen=True)
class Watermark:
    """A date code and, if known, the state of the source when the watermark was set.

    ``last_delivery`` is the latest delivery at that time, and ``rows_covered`` counts its rows at or below the
    watermark. Any additional rows at or below the watermark, in that delivery or a later one, are late arrivals.
    """

    last_load: str = ""
    rows_covered: int | None = None
    last_delivery: int | None = None


class WatermarkStore(Protocol):
    """Persists a mart's watermark. ``store`` advances it, and ``set_back`` rolls it back to undo a load."""

    def read(self) -> Watermark: ...

    def store(self, watermark: Watermark) -> None: ...

    def set_back(self, watermark: Watermark) -> None: ...


class WatermarkTable:
    """An append-only Parquet table with one row per watermark update.

    The watermark is the maximum in the latest ``period`` partition, so it only decreases when ``set_back`` adds one.
    """

    def __init__(self, folder: Folder):
        self.folder = folder

    def read(self) -> Watermark:
        period_dir = self.folder / self._period()
        if not period_dir.exists():
            return Watermark()
        max_row = (
            self.folder.spark.read.schema(_SCHEMA)
            .parquet(period_dir.path)
            .orderBy(F.desc("last_load"))
            .first()
        )
        return Watermark(*max_row) if max_row else Watermark()

    def store(self, watermark: Watermark) -> None:
        self._append(watermark, self.folder / self._period())

    def set_back(self, watermark: Watermark) -> None:
        with self.folder.publishing(self._period(ahead=1)) as staging_dir:
            self._append(watermark, staging_dir)

    def _period(self, ahead: int = 0) -> str:
        return f"{_PERIOD_PREFIX}{max(map(int, self.folder.names_after(_PERIOD_PREFIX)), default=1) + ahead}"

    def _append(self, watermark: Watermark, folder: Folder) -> None:
        columns = (
            F.lit(value).cast(_SCHEMA[name].dataType).alias(name)
            for name, value in asdict(watermark).items()
        )
        self.folder.spark.range(1, numPartitions=1).select(*columns).write.parquet(
            folder.path, mode="append"
        )
