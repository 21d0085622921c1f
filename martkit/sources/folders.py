"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from martkit.session import MAX_CONCURRENT_ACTIONS


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> HadoopPath:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve()
        return HadoopPath(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        fs, path = self._resolve()
        fs.create(path).close()

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: HadoopPath) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_contents_to(self, target: HadoopPath) -> None:
        """Merge this directory's contents into ``target`` without overwriting existing files.

        Marker files (names starting with an underscore) are moved last, once the data is in place.
        """
        if not target.exists():
            fs, path = target._resolve()
            fs.mkdirs(path.getParent())
            self.move_to(target)
            return
        source_names = self.names()
        existing_names = set(target.names())

        def move_entry(name: str) -> None:
            if name not in existing_names:
                (self / name).move_to(target / name)
            elif "=" in name:
                (self / name).move_contents_to(target / name)

        with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
            for is_marker in (False, True):
                list(
                    pool.map(
                        move_entry,
                        [n for n in source_names if n.startswith("_") == is_marker],
                    )
                )

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        sc = self.spark.sparkContext
        path = JavaClass("org.apache.hadoop.fs.Path", sc._gateway._gateway_client)(
            self.path
        )
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ManagedFolder(HadoopPath):
    """A directory with a unique generated name. The library only ever deletes these directories."""

    def __init__(self, parent: HadoopPath, label: str) -> None:
        super().__init__(parent.spark, (parent / f"{label}-{uuid.uuid4().hex}").path)

    def remove(self, name: str | None = None) -> None:
        """Recursively delete the directory, or only its ``name`` entry if given."""
        fs, path = (self / name if name else self)._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
