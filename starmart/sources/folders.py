"""Folder operations and atomic writes on any file system that Spark can access.

Output is written under ``_staging``, which Spark ignores, and is renamed into place when it is complete.
Nothing is overwritten, and only folders allocated by ``Folder.temporary`` are ever deleted.
"""

from __future__ import annotations

import copy
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_STAGING = "_staging"


class Folder:
    """A folder that may not exist yet. Use ``folder / "name"`` to get a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._array_util = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        jvm_path = self._hadoop_path(str(path))
        self._file_system = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = (
            self._file_system.makeQualified(jvm_path).toString().rstrip("/")
        )

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def __truediv__(self, name: str) -> Folder:
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def names_after(self, prefix: str) -> list[str]:
        """Return the sorted names of entries that start with ``prefix``, with the prefix removed."""
        if not self.exists():
            return []
        paths = self._as_text(
            self._paths(self._file_system.listStatus(self._hadoop_path(self.path)))
        )
        names = (path.rpartition("/")[2] for path in paths)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def files(self) -> list[str]:
        """Recursively list all files at this path or glob pattern, including hidden files that Spark ignores."""
        jvm_paths = self._paths(
            self._file_system.globStatus(self._hadoop_path(self.path))
        )
        previous_paths = []
        while (
            jvm_paths is not None
            and (paths := self._as_text(jvm_paths)) != previous_paths
        ):
            jvm_paths = self._paths(self._file_system.listStatus(jvm_paths))
            previous_paths = paths
        return sorted(previous_paths)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path)
        ).getLength()

    def file_count(self) -> int:
        """Return the number of files in this folder and its subfolders."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self.path)
        ).getFileCount()

    def read_json(self, name: str) -> Any:
        with closing(
            self._file_system.open(self._hadoop_path(f"{self.path}/{name}"))
        ) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file that must not exist yet."""
        self.write_bytes(name, json.dumps(content, indent=1).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file that must not exist yet."""
        with closing(
            self._file_system.create(self._hadoop_path(f"{self.path}/{name}"), False)
        ) as stream:
            stream.write(bytearray(content))

    def move_to(self, target: Folder) -> None:
        """Rename this folder to ``target``. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(
                f"{target.path} already exists; is another job writing here?"
            )
        if not self._file_system.rename(
            self._hadoop_path(self.path), self._hadoop_path(target.path)
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def unique(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subfolder and delete it recursively on exit."""
        temp_dir = self.unique(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(self._hadoop_path(temp_dir.path), True)

    def staging(self) -> AbstractContextManager[Folder]:
        """Provide a temporary staging folder for output that will be moved into this folder."""
        return (self / _STAGING).temporary("write")

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a staging folder and rename it to ``self / name`` if the block succeeds."""
        with self.staging() as staging_dir:
            yield staging_dir
            staging_dir.move_to(self / name)

    def _paths(self, statuses: JavaObject) -> JavaObject:
        return self._file_util.stat2Paths(statuses)

    def _as_text(self, jvm_paths: JavaObject) -> list[str]:
        """Convert JVM paths to strings in one Py4J call, since a call per entry is slow for large listings."""
        joined_paths = self._array_util.toString(jvm_paths)[1:-1]
        scheme = self.path.partition(":")[0]
        return (
            re.split(f",(?={re.escape(scheme)}:/)", joined_paths)
            if joined_paths
            else []
        )
