"""Hadoop file system operations not covered by Spark's readers and writers."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> StoragePath:
        child = StoragePath(self.spark, f"{self.path}/{name}")
        child._path_class, child._file_system = self._path_class, self._file_system
        return child

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def data_files(self) -> list[str]:
        """List entry names, excluding the hidden and metadata files that Spark ignores."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Atomically write a small text file to this directory."""
        temp_file = self / f".draft-{uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: StoragePath) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create(self) -> StoragePath:
        """Create this directory if it does not exist."""
        if not self.exists():
            self._made_here = self._file_system.mkdirs(self._hadoop_path)
        return self

    def discard(self) -> None:
        """Recursively delete this directory, but only if this instance created it."""
        if self._made_here:
            self._file_system.delete(self._hadoop_path, True)
            self._made_here = False
