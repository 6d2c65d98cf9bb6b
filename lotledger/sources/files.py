"""Directory and small-file operations on any Hadoop-compatible file system."""

import json
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory in shared storage. Entries are never overwritten or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        raw_path = self._hadoop_path(path)
        self._files = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify the path: it is stored in version manifests, where a relative path is ambiguous.
        self._root = self._files.makeQualified(raw_path)
        self.path = self._root.toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._files.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._files.exists(self._entry(name))

    def read_json(self, name: str):
        """Read and parse a small JSON file."""
        with closing(self._files.open(self._entry(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, name: str, content) -> None:
        """Atomically create a small JSON file. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}"
        with closing(self._files.create(self._entry(temp_name))) as stream:
            stream.write(json.dumps(content).encode())
        self._rename(self._entry(temp_name), self._entry(name))

    def move(self, name: str, destination: "Folder") -> None:
        """Move an entry to another directory. Raises ``FileExistsError`` if it exists there."""
        self._files.mkdirs(destination._root)
        self._rename(self._entry(name), destination._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)

    def _rename(self, source, destination) -> None:
        if self._files.exists(destination) or not self._files.rename(
            source, destination
        ):
            raise FileExistsError(destination.toString())
