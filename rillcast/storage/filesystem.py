"""Lightweight metadata operations on any file system that Spark can write to."""

import json
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    @property
    def is_local(self) -> bool:
        return self._hadoop.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its scheme and authority."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def names(self, directory: str) -> list[str]:
        """List the entries of a directory that are visible to Spark. Return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under a path."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a path atomically, failing if the target already exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"cannot rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a file or directory recursively. Callers must only pass paths that they created in this run."""
        self._hadoop.delete(self._path(path), True)

    def read_json(self, path: str) -> dict:
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: dict) -> None:
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/.{name}-{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)
