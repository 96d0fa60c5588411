"""Helpers for running this package's NumPy code in Spark tasks and storing intermediate results of long pipelines."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import starmart
from starmart.session import get_unset_settings, using_settings
from starmart.sources.folders import Folder
from starmart.sources.scratch import scratch_folder, temporary_folder

# A task's memory usage is a small multiple of its input batch size, so cap batches by bytes.
_BATCH_LIMIT_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * 2**20)}

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_ARCHIVE = "starmart-tasks.zip"

_archive_lock = threading.Lock()


def prepare_executors(spark: SparkSession) -> None:
    """Make this package importable on the executors, and set the Arrow batch size limit unless already configured."""
    for name, value in get_unset_settings(spark, _BATCH_LIMIT_CONF).items():
        spark.conf.set(name, value)
    package_dir = Path(starmart.__file__).parent
    with _archive_lock:
        # If the package is not a directory, it came from --py-files and is already on the executors.
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = scratch_folder(spark, "code")
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")


def apply_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> Column:
    """Apply ``func`` to ``column`` one Arrow batch at a time, returning a column of type ``return_type``."""
    prepare_executors(spark)

    @F.arrow_udf(return_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        return func(batch)

    return process_batch(column)


def sanitise_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, as the operators expect."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a temporary folder shared by a job's steps. Each step's shuffle files are deleted once it is written."""
    with using_settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_folder(
        spark, label
    ) as folder:
        yield folder
