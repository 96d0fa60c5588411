"""DataFrame size estimates for tuning task and file counts. These affect performance only, never results.

PySpark has no public API for optimizer statistics, so this is the only module that reads them from the JVM.
"""

from __future__ import annotations

import math

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame

from starmart.session import get_shuffle_partitions

_FEWEST_BYTES_PER_TASK = 2**20
_MOST_BYTES_PER_TASK = 2**27

# On-disk bytes per task for a hash table or sort. The data takes about 25 times as much space in memory.
IN_MEMORY_BYTES_PER_TASK = 2**22

# The size the optimizer reports for an input without statistics.
_UNKNOWN_BYTES = 2**63 - 1

# Up to this many tasks may each write a file to every output partition without rebalancing.
_FEW_TASKS = 32

_FEWEST_FILES, _FEWEST_ROWS_PER_FILE = 8, 20_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. For stored data it is based on file sizes."""
    return int(_get_optimized_plan(rows).stats().sizeInBytes())


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the inputs scanned to compute ``rows``."""
    scans = _get_optimized_plan(rows).collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= max(threshold, 0)


def estimate_parallelism(rows: DataFrame) -> int:
    """Estimate the task count for the input of ``rows``: one per core, unless it is very small or very large."""
    input_bytes = scanned_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        min(input_bytes // _FEWEST_BYTES_PER_TASK + 1, cores),
        input_bytes // _MOST_BYTES_PER_TASK,
    )


def estimate_tasks_to_fit_memory(rows: DataFrame) -> int:
    """Estimate the tasks needed to fit the input in memory. Use the shuffle partition count if its size is unknown."""
    input_bytes = scanned_bytes(rows)
    return (
        input_bytes // IN_MEMORY_BYTES_PER_TASK + 1
        if input_bytes < _UNKNOWN_BYTES
        else get_shuffle_partitions(rows.sparkSession)
    )


def fits_memory(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` fits in memory with one task per core."""
    return (
        estimate_tasks_to_fit_memory(rows)
        <= rows.sparkSession.sparkContext.defaultParallelism
    )


def get_max_rows_per_file(row_count: int) -> int:
    """Return a row limit that yields enough files for parallel downstream reads, even if one task writes them."""
    return max(math.ceil(row_count / _FEWEST_FILES), _FEWEST_ROWS_PER_FILE)


def cluster_for_write(rows: DataFrame, partition_column: str) -> DataFrame:
    """Cluster ``rows`` so that a partitioned write produces few files per partition.

    The rebalance hint also splits large partitions across tasks. Small jobs skip the shuffle.
    """
    return (
        rows
        if estimate_parallelism(rows) <= _FEW_TASKS
        else rows.hint("rebalance", partition_column)
    )


def _get_optimized_plan(rows: DataFrame) -> JavaObject:
    return rows._jdf.queryExecution().optimizedPlan()
