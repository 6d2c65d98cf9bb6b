"""Read-only access to a directory of input tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.providers import PROVIDERS
from lotledger.schema import OFFSET_SCHEMA, RECORD_SCHEMA, REVIEW_SCHEMA
from lotledger.sources.tables import VersionedTable, create_scratch_table
from lotledger.sources.topic import read_topic

TOPIC = "lot_messages"
TARGET = "merged_auction_record"
STAGING = "incoming_auction_record"
REVIEWS = "match_reviews"
OFFSETS = "consumer_offsets"


@dataclass(frozen=True)
class Dataset:
    """The tables in ``data_dir``, each read with its declared schema."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def messages(self) -> DataFrame:
        """Read the archived topic."""
        return read_topic(self.spark, self.path(TOPIC))

    def target(self) -> DataFrame:
        """Read the target table of auction records."""
        return self._read(TARGET, RECORD_SCHEMA)

    def staging(self) -> DataFrame:
        """Read the staged records, which are loaded but not yet merged."""
        return self._read(STAGING, RECORD_SCHEMA)

    def all_records(self) -> DataFrame:
        """Return the union of the target and staged records."""
        return self.target().union(self.staging())

    def dumps(self) -> dict[str, DataFrame]:
        """Read the bulk dumps, keyed by provider name."""
        return {p.name: self._read(p.dump_table, p.dump_schema) for p in PROVIDERS}

    def reviews(self) -> DataFrame:
        """Read the manually reviewed record pairs."""
        return self._read(REVIEWS, REVIEW_SCHEMA)

    def offsets(self) -> DataFrame:
        """Read the consumer offsets committed by previous runs."""
        return self._read(OFFSETS, OFFSET_SCHEMA)

    def working_table(self, table: str = TARGET, **notes) -> VersionedTable:
        """Create a writable scratch record table whose first version references the input files."""
        scratch_table = create_scratch_table(self.spark, table)
        scratch_table.commit([self.path(table)], **notes)
        return scratch_table

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
