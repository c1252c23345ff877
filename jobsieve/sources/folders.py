"""Basic file operations on whichever Hadoop file system Spark is configured to use."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HDFS rejects renames onto an existing file. Elsewhere this prevents races within one application.
_rename_lock = threading.Lock()


class Folder:
    """A folder on HDFS, an object store or the local disk. Paths may be relative or absolute."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Atomically create a small file. Return False if it already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _rename_lock:
            created = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        if not created:
            self._fs.delete(temp_path, False)
        return created

    def size(self) -> int:
        """Return the total size of the folder in bytes, including subfolders."""
        return self._fs.getContentSummary(self._root).getLength()

    def glob(self, pattern: str) -> list[str]:
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def _child(self, name: str):
        return self._new_path(self._root, name)
