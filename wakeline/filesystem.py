"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import atexit
import uuid
from contextlib import closing, suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`. Intended for metadata only, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, as Spark's file sources report it."""
        return self._store.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._store.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._store.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str, n_segments: int = 1) -> list[str]:
        """Return the last `n_segments` segments of each path matching a glob pattern, in ascending path order."""
        return [
            "/".join(status.getPath().toString().split("/")[-n_segments:])
            for status in self._matches(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, if any, without transferring the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        with closing(self._store.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._store.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists(path) or not self._store.rename(temp_path, self._path(path)):
            self._store.delete(temp_path, False)
            raise FileExistsError(path)

    def temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder under `parent` that is deleted when the process exits."""
        folder = f"{parent.rstrip('/')}/wakeline-{uuid.uuid4().hex}"
        hadoop_path = self._path(folder)
        self._store.mkdirs(hadoop_path)

        @atexit.register
        def delete_folder() -> None:
            with suppress(Py4JError, OSError):
                self._store.delete(hadoop_path, True)

        return folder

    def _matches(self, pattern: str):
        return self._store.globStatus(self._path(pattern)) or []
