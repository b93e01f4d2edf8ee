"""Metadata file I/O and directory listing on any Hadoop-compatible file system available to the session."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(hadoop_path).toString().rstrip("/")

    def _child(self, name: str):
        return self._path(f"{self.uri}/{name}")

    def create(self, name: str) -> str:
        """Create a subfolder if it does not exist and return its URI."""
        self._files.mkdirs(self._child(name))
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.pending")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by another job.")
