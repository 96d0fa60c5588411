"""Start file streams and resume them from their checkpoints."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from starmart.operators.sizes import IN_MEMORY_BYTES_PER_TASK
from starmart.schemas import SALES
from starmart.session import get_unset_settings, get_shuffle_partitions, using_settings
from starmart.sources.deliveries import read_lines
from starmart.sources.folders import Folder

# Keep unbounded state on disk in RocksDB, and upload only its changelog after each batch.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class Arrivals:
    """The input folder of a file stream, with its trigger and batch size settings.

    Without an ``interval`` such as '1 minute', the stream processes the available files and stops, which suits
    scheduled jobs. With one it keeps running. ``partitions`` overrides the session's shuffle partition count,
    which is fixed after a stateful stream's first run. A batch is limited by either ``files_per_batch`` or
    ``bytes_per_batch``, not both, and always includes at least one file.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    partitions: int | None = None
    bytes_per_batch: int | None = None

    def fitting_memory(self, spark: SparkSession) -> Arrivals:
        """Return this source with batches capped to fit in task memory, so a larger backlog yields more batches.

        ``files_per_batch`` is preserved if that many files of the folder's average size fit.
        """
        num_tasks = min(
            self.partitions or get_shuffle_partitions(spark),
            spark.sparkContext.defaultParallelism,
        )
        max_bytes = num_tasks * IN_MEMORY_BYTES_PER_TASK
        folder = Folder(spark, self.path)
        if self.files_per_batch:
            avg_file_bytes = (
                folder.size() / max(folder.file_count(), 1) if folder.exists() else 0
            )
            if self.files_per_batch * avg_file_bytes <= max_bytes:
                return self
        return replace(
            self,
            files_per_batch=None,
            bytes_per_batch=min(self.bytes_per_batch or max_bytes, max_bytes),
        )

    def sales(self, spark: SparkSession) -> DataFrame:
        """Read incoming Parquet files as a stream with the sales schema."""
        return (
            self._reader(spark)
            .schema(SALES)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read incoming CSV files as a stream of lines."""
        return read_lines(self._reader(spark), self.path)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # By default Spark skips files a week older than the newest one, which can happen with moved files.
        reader = spark.readStream.option("maxFileAge", "36500d")
        limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        return reader.options(
            **{name: limit for name, limit in limits.items() if limit}
        )


def start(
    rows: DataFrame,
    source: Arrivals,
    checkpoint_folder: Folder,
    write_batch: Callable[[DataFrame, str], object],
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated ``rows`` and load ID to ``write_batch``.

    After a failure the last batch is replayed with the same ID, so ``write_batch`` must be idempotent. Blocks until
    the query terminates, unless the source has a trigger interval.
    """
    stream_name = checkpoint_folder.path.rpartition("/")[2]
    trigger = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_folder.path)
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, f"{stream_name}-{batch_id:08d}"
            )
        )
    )
    with _stream_start_lock:
        settings = (
            get_unset_settings(rows.sparkSession, _LARGE_STATE_SETTINGS)
            if large_state
            else {}
        )
        if source.partitions:
            settings["spark.sql.shuffle.partitions"] = str(source.partitions)
        # A stream copies the session's settings when it starts.
        with using_settings(rows.sparkSession, settings):
            query = writer.start()
    if not source.interval:
        query.awaitTermination()
    return query
