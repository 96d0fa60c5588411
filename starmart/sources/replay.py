"""Replay historical rows unchanged, to test a job on real data or to backfill a mart from an archive."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.sizes import get_max_rows_per_file
from starmart.session import run_concurrently
from starmart.sources.folders import Folder

_LINES_PER_CHUNK = 20_000

# A micro-batch reads whole files, so a longer history should produce more files rather than larger ones.
_MAX_ROWS_PER_FILE = 250_000

# Replayed files arrive in three batches: two before the stream's first run and one while it is stopped.
_BATCHES_BY_RUN = ((0, 1), (2,))
_NUM_BATCHES = 3

# The micro-batch size is derived from the file count, so batch folders must contain only data files.
_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Takes the landing path and the number of files per micro-batch, processes all available files and stops.
Stream = Callable[[str, int], object]


def as_of(source_df: DataFrame, delivery_no: int | None) -> DataFrame:
    """Return a snapshot of the source table as of the given delivery, or its current state if None."""
    return (
        source_df
        if delivery_no is None
        else source_df.filter(f"delivery_no <= {delivery_no}")
    )


def with_delivery_load_id(source_df: DataFrame) -> DataFrame:
    """Add a ``load_id`` column that assigns each delivery to its own load."""
    return source_df.withColumn("load_id", F.expr("concat('delivery_', delivery_no)"))


def restore_files(
    lines_df: DataFrame, folder: Folder, subfolders: Sequence[str] = ()
) -> None:
    """Rebuild the original CSV deliveries from archived lines (file_name, line_no, line_text).

    Large deliveries are split across tasks into part files that each repeat the header. A delivery with a missing
    header gets a blank first line. ``subfolders`` lists additional partition columns that precede ``file_name``.
    """
    num_tasks = lines_df.sparkSession.sparkContext.defaultParallelism
    partition_cols = [*subfolders, "file_name"]
    task_id = F.expr(
        f"int(pmod(hash(file_name) + line_no div {_LINES_PER_CHUNK}, {num_tasks}))"
    )
    assigned_df = lines_df.withColumn("task", task_id)
    part_files_df = assigned_df.select(*partition_cols, "task").distinct()
    first_lines_df = lines_df.filter("line_no = 1").select("file_name", "line_text")
    headers_df = part_files_df.join(first_lines_df, "file_name", "left").selectExpr(
        *partition_cols,
        "task",
        "CAST(NULL AS BIGINT) AS line_no",
        "coalesce(line_text, '') AS line_text",
    )
    (
        headers_df.unionByName(assigned_df.filter("line_no <> 1"))
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(folder.path, lineSep="\r\n")
    )


def replay_sales(
    source_df: DataFrame, columns: Sequence[str], folder: Folder, run_stream: Stream
) -> None:
    """Replay the given ``columns`` of all source rows through ``run_stream`` as Parquet files.

    Deliveries are assigned to batches round-robin, so they arrive out of order. Each batch is written by a
    separate job, because a partitioned write would make every task sort its entire input.
    """
    batch_expr = F.expr(f"pmod(delivery_no, {_NUM_BATCHES})")
    row_counts = dict(source_df.groupBy(batch_expr).count().collect())
    rows_per_file = min(
        get_max_rows_per_file(sum(row_counts.values()) // _NUM_BATCHES),
        _MAX_ROWS_PER_FILE,
    )

    def write_batch(batch_id: int) -> None:
        writer = source_df.filter(batch_expr == batch_id).selectExpr(*columns).write
        writer.options(maxRecordsPerFile=rows_per_file, **_NO_SUCCESS_FILE).parquet(
            _get_pending_folder(folder, batch_id).path
        )

    run_concurrently(
        source_df.sparkSession,
        *(
            partial(write_batch, batch_id)
            for batch_id in range(_NUM_BATCHES)
            if batch_id in row_counts
        ),
    )
    _release_batches(folder, run_stream)


def replay_files(lines_df: DataFrame, folder: Folder, run_stream: Stream) -> None:
    """Replay all archived deliveries through ``run_stream`` as CSV files. Each delivery lands atomically."""
    batched_df = lines_df.withColumn(
        "wave", F.expr(f"pmod(crc32(file_name), {_NUM_BATCHES})")
    )
    restore_files(batched_df, folder / "waiting", subfolders=["wave"])
    _release_batches(folder, run_stream)


def _get_pending_folder(folder: Folder, batch_id: int) -> Folder:
    return folder / "waiting" / f"wave={batch_id}"


def _release_batches(folder: Folder, run_stream: Stream) -> None:
    """Move pending batches to the landing folder and run the stream, with about one micro-batch for each."""
    landing_dir = folder / "landing"
    landing_dir.create()
    for batch_ids in _BATCHES_BY_RUN:
        num_files = 0
        for batch_id in batch_ids:
            pending_dir = _get_pending_folder(folder, batch_id)
            if pending_dir.exists():
                num_files += pending_dir.file_count()
                pending_dir.move_to(landing_dir / f"wave-{batch_id}")
        run_stream(landing_dir.path, max(math.ceil(num_files / len(batch_ids)), 1))
