"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir`` so that they outlive executors.

A job that ends in stored tables takes a ``temporary_folder`` and leaves nothing behind. A job that returns a
DataFrame takes a ``scratch_folder`` and leaves its expiry to the cluster, because the result still reads from it.
"""

from __future__ import annotations

import tempfile
import threading
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder under the shared checkpoint directory."""
    return Folder(spark, _get_checkpoint_dir(spark)).unique(prefix)


def temporary_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[Folder]:
    """Provide a folder under the shared checkpoint directory that is deleted when the ``with`` block exits."""
    return Folder(spark, _get_checkpoint_dir(spark)).temporary(prefix)


def checkpoint_frame(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` for reuse, preserving the partitioning."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder, by default a scratch folder, and read them back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics for choosing a join strategy.
    """
    path = (folder or scratch_folder(rows.sparkSession, "step")).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, folder: Folder | None = None, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also return the values of the SQL ``aggregates``, computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **aggregates)
    return materialize(observed_df, folder), observation.get


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return ``rows`` and an attached observation that holds the SQL ``aggregates`` once the rows are written."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in aggregates.items())
        ),
        observation,
    )


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a temp directory."""
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        path = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
        if not path:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            path = tempfile.mkdtemp(prefix="starmart-")
        if not current_dir:
            sc.setCheckpointDir(path)
    return path
