"""File utilities for any file system that Spark supports, built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or a URI such as ``s3a://bucket/folder``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_of(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._name = self._path.toString()

    def __str__(self) -> str:
        return self._name

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def bare_path(self) -> str:
        """The absolute path without scheme and host."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def matching(self, pattern: str) -> list[str]:
        """List the paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus((self / pattern)._path) or []
        ]

    def remove_on_exit(self) -> None:
        """Register a temporary directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path)

    def remove_scratch(self) -> None:
        """Delete this path now if it was registered with `remove_on_exit`; otherwise do nothing."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file. It must not exist yet."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_with(self, text: str) -> None:
        """Atomically create a small text file. It must not exist yet."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}.draft")
        temp_file.write_bytes(text.encode())
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} was created by another writer")

    def move_in(self, source_path: str, name: str) -> None:
        """Move a fully written ``source_path`` on the same file system to ``name`` under this directory."""
        target = self._path_of(f"{self}/{name}")
        if not (
            self._system.mkdirs(target.getParent())
            and self._system.rename(self._path_of(source_path), target)
        ):
            raise OSError(f"{source_path} could not be moved to {self}/{name}")
