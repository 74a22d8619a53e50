"""File listing and marker file utilities for any Hadoop-compatible file system."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class StoredFile(NamedTuple):
    """File metadata: percent-encoded URI, path within the listed directory, size in bytes and modification time."""

    uri: str
    below: str
    size: int
    modified: int


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves identically in every process."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def files(self) -> list[StoredFile]:
        """Recursively list the files at or under this path, including hidden ones. Empty if the path does not exist."""
        files = []
        stack = [(self._hadoop_path, "")] if self.exists() else []
        while stack:
            directory, prefix = stack.pop()
            for status in self._file_system.listStatus(directory):
                path = status.getPath()
                relative_path = f"{prefix}/{path.getName()}"
                if status.isDirectory():
                    stack.append((path, relative_path))
                else:
                    uri = path.toUri().toString()
                    files.append(
                        StoredFile(
                            uri,
                            relative_path,
                            status.getLen(),
                            status.getModificationTime(),
                        )
                    )
        return sorted(files)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def folders_with(self, marker: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain the relative path ``marker``."""
        matches = (
            self._file_system.globStatus(self._hadoop_path.suffix(f"/*/{marker}")) or []
        )
        return sorted(
            status.getPath().toString().removesuffix(f"/{marker}").rpartition("/")[2]
            for status in matches
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_marker(self) -> None:
        """Create a marker file. It is empty, so it can never be partially written."""
        self._file_system.createNewFile(self._hadoop_path)


class TemporaryFolder(Location):
    """A randomly named directory under ``parent``. This object creates it, so it can safely delete it."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/reelmart-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
