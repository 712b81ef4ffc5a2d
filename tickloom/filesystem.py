"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on cluster storage, such as HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def location(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def has_matches(self) -> bool:
        """Return whether the path matches anything when treated as a glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on exit. Fails if it already exists."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller created."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, temp_name: str, text: str) -> None:
        """Write a small file atomically by renaming a temp file. Fails if the target exists."""
        source = self._new_path(self._path, temp_name)
        target = self._new_path(self._path, name)
        stream = self._fs.create(source, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(source, target):
            raise FileExistsError(target.toString())
