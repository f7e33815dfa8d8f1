"""File operations not covered by the DataFrame API, implemented with the Hadoop FileSystem API."""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Lists directories and reads or writes small text files on any file system the session can access."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        """Return True if the file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def has_match(self, pattern: str) -> bool:
        """Return True if any path matches the glob pattern, without fetching each match from the JVM."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(directory))

    def folders_in(self, directory: str) -> list[str]:
        """Return the sorted subdirectory names in a directory, or an empty list if it does not exist."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries(directory)
            if entry.isDirectory()
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not create {path}")

    def _entries(self, directory: str) -> list[JavaObject]:
        fs, hadoop_path = self._locate(directory)
        return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
