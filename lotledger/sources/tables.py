"""Parquet tables with atomic commits and version history.

Parquet has no DELETE or MERGE, and overwriting a path loses data if the job fails. Rows are
therefore always written to a new directory under ``data/``, and a numbered manifest under
``versions/`` lists the table's paths. Readers see the previous version until that manifest exists.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.schema import RECORD_SCHEMA, require_columns
from lotledger.session import new_scratch_path
from lotledger.sources.files import Folder


class TableChangedError(RuntimeError):
    """Another writer committed first, so this write is based on a stale version."""


@dataclass(frozen=True)
class Version:
    """A table snapshot and the metadata (``notes``) committed with it. Version 0 is empty."""

    number: int = 0
    paths: tuple[str, ...] = ()
    notes: Mapping = field(default_factory=dict)


class VersionedTable:
    """A versioned Parquet table at ``location``, read with a declared schema."""

    def __init__(
        self, spark: SparkSession, location: str, schema: StructType = RECORD_SCHEMA
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, location)
        self._versions = self.folder / "versions"

    def version(self, version_number: int | None = None) -> Version:
        """Return the given version, or the latest by default."""
        if version_number is None:
            version_number = self._latest_number()
        if version_number == 0:
            return Version()
        if not self._versions.has(_version_file(version_number)):
            raise ValueError(
                f"The table {self.folder.path} has no version {version_number}."
            )
        manifest = self._versions.read_json(_version_file(version_number))
        return Version(version_number, tuple(manifest["paths"]), manifest["notes"])

    def read(self, version_number: int | None = None) -> DataFrame:
        """Read the table as of the given version, or the latest by default."""
        return self.read_paths(self.version(version_number).paths)

    def read_paths(
        self, paths: Iterable[str], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given directories or files of this table, whether or not they are committed."""
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def write(self, df: DataFrame, *partition_by: str) -> str:
        """Write ``df`` to a new, uncommitted data directory and return its path."""
        path = f"{self.folder.path}/data/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return path

    def write_split(self, df: DataFrame, partition_by: str) -> "SplitFolders":
        """Like :meth:`write`, but partition by a column in one pass and return the paths by value."""
        parent = Folder(self.spark, self.write(df, partition_by))
        return SplitFolders(
            {
                name.removeprefix(f"{partition_by}="): f"{parent.path}/{name}"
                for name in parent.names()
            }
        )

    def commit(
        self, paths: Iterable[str], base: Version | None = None, **notes
    ) -> Version:
        """Commit a version consisting only of the Parquet data at ``paths``, without copying it.

        If the data was derived from this table, pass that version as ``base``, so the commit fails
        if a newer version exists. Existing metadata is kept unless ``notes`` overrides it.
        """
        base = base or self.version()
        return self._publish(
            Version(base.number + 1, tuple(paths), {**base.notes, **notes})
        )

    def adopt(self, path: str) -> Version:
        """Commit existing Parquet files as the entire table, after validating their columns."""
        require_columns(self.spark.read.parquet(path).columns, self.schema)
        return self.commit([Folder(self.spark, path).path])

    def append(self, paths: Iterable[str], **notes) -> Version:
        """Append the data at ``paths`` to the table."""
        base = self.version()
        return self.commit([*base.paths, *paths], base, **notes)

    def replace(self, df: DataFrame, base: Version | None = None) -> Version:
        """Write ``df`` and commit it as the entire table."""
        return self.commit([self.write(df)], base)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> Version:
        """Apply ``transform`` to the table and commit the result, keeping only declared columns."""
        base = self.version()
        return self.replace(
            transform(self.read_paths(base.paths)).select(self.schema.names), base
        )

    def roll_back(self, version_number: int) -> Version:
        """Restore the data and metadata of an earlier version as a new version."""
        snapshot = self.version(version_number)
        return self._publish(
            Version(self._latest_number() + 1, snapshot.paths, snapshot.notes)
        )

    def unused_folders(self, keep_last: int) -> list[str]:
        """List the data directories referenced only by versions older than the last ``keep_last``.

        The library never deletes them; cleanup is left to the table owner. External files and
        uncommitted output from running or stopped jobs are never listed.
        """
        if keep_last < 1:
            raise ValueError("At least the current version must be kept.")
        data_dir = self.folder / "data"
        latest = self._latest_number()
        last_version_by_dir = {
            path.removeprefix(f"{data_dir.path}/").partition("/")[0]: version_number
            for version_number in range(1, latest + 1)
            for path in self.version(version_number).paths
        }
        unused = (
            name
            for name in data_dir.names()
            if last_version_by_dir.get(name, latest) <= latest - keep_last
        )
        return [f"{data_dir.path}/{name}" for name in unused]

    def _latest_number(self) -> int:
        """Find the latest version by exponential search; gapless numbers make listing unnecessary."""
        latest, step = 0, 1
        while step:
            if self._versions.has(_version_file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _publish(self, version: Version) -> Version:
        manifest = {"paths": version.paths, "notes": version.notes}
        try:
            self._versions.create_json(_version_file(version.number), manifest)
        except FileExistsError as exc:
            raise TableChangedError(
                f"Version {version.number} of {self.folder.path} was committed by another writer."
            ) from exc
        return version


class SplitFolders(dict[str, str]):
    """Output directories keyed by partition value. Values with no rows have no entry."""

    def of(self, value: str) -> list[str]:
        """Return a list with the path of the given partition, or an empty list if there is none."""
        return [self[value]] if value in self else []


def create_scratch_table(
    spark: SparkSession, name: str, schema: StructType = RECORD_SCHEMA
) -> VersionedTable:
    """Create an empty table in the cluster's shared scratch storage."""
    return VersionedTable(spark, new_scratch_path(spark, name), schema)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in shared scratch storage and read it back."""
    table = create_scratch_table(df.sparkSession, name, df.schema)
    return table.read_paths(table.replace(df).paths)


def _version_file(version_number: int) -> str:
    return f"{version_number:010}.json"
