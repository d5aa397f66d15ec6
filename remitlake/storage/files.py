"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def to_glob_pattern(location: str) -> str:
    """Return a glob matching only this location. File streams reject a single-file path but accept it as a glob."""
    parent, separator, name = location.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


class Folder:
    """A directory on HDFS, an object store or a local disk. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        path = self._new_path(location)
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = path.getFileSystem(self._conf)
        self.location = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Resolve a relative path to a full URI. Fully qualified URIs are returned unchanged."""
        return name if ":/" in name else f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        return [
            self._name(status) for status in self._fs.globStatus(self._resolve(pattern))
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last path that matches a glob pattern, without fetching the other matches from the JVM."""
        statuses = self._fs.globStatus(self._resolve(pattern))
        return self._name(statuses[-1]) if statuses else None

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of a directory."""
        path = self._resolve(name)
        return path.getFileSystem(self._conf).getContentSummary(path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a new text file by writing to a temporary path and renaming it."""
        temp_path = self._resolve(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path(name)} was written by someone else")

    def _name(self, status: JavaObject) -> str:
        return status.getPath().toString().removeprefix(self.path(""))

    def _resolve(self, name: str) -> JavaObject:
        return self._new_path(self.path(name))
