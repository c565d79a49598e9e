"""Small-file I/O via the Hadoop FileSystem API, which works wherever Spark can write."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def read_last(self, pattern: str) -> str | None:
        """Read the last file by name that matches the glob `pattern`; return None if none match."""
        matches = self._files.globStatus(self._child(pattern))
        if not matches:
            return None
        stream = self._files.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        target_path = self._child(name)
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer has already created {target_path}")

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._new_path(self._root, name)
