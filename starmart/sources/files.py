"""Small-file operations on any file system supported by Spark."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

_FILE_STATUS_PATTERN = re.compile(
    r"path=(.*?); isDirectory=(true|false)(?:; length=(\d+))?", re.DOTALL
)


class Folder:
    """A folder on a Hadoop-compatible file system. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(path)
        self.location: str = self._root.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _path(self, name: str):
        return self._new_path(self / name)

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._path(name))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        return sorted(self._sizes(pattern))

    def file_sizes(self) -> dict[str, int]:
        """Recursively list file sizes in bytes, including hidden files that Spark ignores."""
        sizes, pattern = {}, "*"
        while entries := self._sizes(pattern):
            sizes |= {name: size for name, size in entries.items() if size is not None}
            pattern += "/*"
        return sizes

    def _sizes(self, pattern: str) -> dict[str, int | None]:
        """Map each matching path to its size in bytes, or to None for a directory.

        The listing is fetched as a single string because one JVM call per file would be slow.
        """
        statuses = self._fs.globStatus(self._path(pattern))
        entries = _FILE_STATUS_PATTERN.findall(
            self._jvm.org.apache.commons.lang3.ArrayUtils.toString(statuses)
        )
        start = len(self.location) + 1
        return {
            path[start:]: None if is_dir == "true" else int(size)
            for path, is_dir, size in entries
        }

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        self.write_new_bytes(name, text.encode())

    def write_new_bytes(self, name: str, content: bytes) -> None:
        """Write ``name`` atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.pending"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a path within the folder; raise ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {self / source} to {self / target}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)
