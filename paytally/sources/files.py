"""Directory access on Hadoop-compatible file systems such as HDFS, object stores or local disk."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory wrapper for listing, reading and writing small files. Deletes are unsupported."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves identically in every process."""
        return self._system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Fails if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._place(temp_path, name)

    def adopt(self, source: "Folder", name: str) -> None:
        """Move a completed file or subdirectory here from ``source``. Fails if it exists here."""
        self._system.mkdirs(self._path)
        self._place(source._child(name), name)

    def _place(self, source_path, name: str) -> None:
        if self.has(name) or not self._system.rename(source_path, self._child(name)):
            raise FileExistsError(f"{self._child(name)} was created by another writer")

    def _child(self, name: str):
        return self._new_path(self._path, name)
