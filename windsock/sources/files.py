"""File system operations missing from Spark's API, using the session's Hadoop client."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system the session can access. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._io = getattr(spark._jvm, "org.apache.commons.io.IOUtils")
        root = self._path_class(path)
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def names(self, subdir: str = ".") -> list[str]:
        """List entry names in this directory or `subdir`. Return an empty list if it is missing."""
        directory = self._resolve(subdir)
        if not self._fs.exists(directory):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(directory)]

    def sizes(self, suffix: str) -> list[int]:
        """Return the size in bytes of each file in this directory whose name ends in `suffix`."""
        entries = self._fs.listStatus(self._resolve("."))
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName().endswith(suffix)
        ]

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._resolve(name))
        try:
            return self._io.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_if_free(self, temp_name: str, target_name: str) -> bool:
        """Rename a subdirectory unless the target exists, and return whether it succeeded.

        Hadoop moves the source into an existing destination instead of failing, so finding it
        nested there means a concurrent writer won the race. `temp_name` should start with an
        underscore so that readers skip it.
        """
        if self.exists(target_name):
            return False
        renamed = self._fs.rename(self._resolve(temp_name), self._resolve(target_name))
        return renamed and not self.exists(f"{target_name}/{temp_name}")

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")
