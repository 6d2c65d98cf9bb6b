"""Jobs that ingest topic messages into staging and quarantine invalid messages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when
from pyspark.sql.types import StructType

from lotledger.functions.payloads import (
    STRING_TAG,
    json_type,
    parse_object,
    tag_strings,
    untag_string,
)
from lotledger.functions.text import any_of, clean_text, decode_utf8
from lotledger.operators.frames import evaluate_once, ensure_min_partitions
from lotledger.operators.normalize import (
    ACCEPTED,
    REJECTED,
    has_lot_key,
    validate_messages_leniently,
    validate_messages,
)
from lotledger.operators.offsets import get_end_offsets
from lotledger.providers import PROVIDERS
from lotledger.schema import (
    DELIVERED_RECORD_SCHEMA,
    MESSAGE_SCHEMA,
    QUARANTINE_SCHEMA,
    RECORD_SCHEMA,
)
from lotledger.settings import settings
from lotledger.sources.dataset import STAGING, Dataset
from lotledger.sources.tables import SplitFolders, VersionedTable, create_scratch_table

RECOVERED_SCHEMA = StructType(
    [QUARANTINE_SCHEMA["msg_id"], QUARANTINE_SCHEMA["reason"], *RECORD_SCHEMA]
)

# Allowing more concurrent writers than there are outcomes avoids a per-task sort by outcome.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class IngestBatch:
    """Uncommitted output of a single pass over messages, partitioned by validation outcome.

    Records, rejects and topic offsets all come from the same pass, so each payload is parsed
    once and all three stay consistent even if new messages arrive in the meantime.
    """

    table: VersionedTable
    folders: SplitFolders

    @property
    def record_folders(self) -> list[str]:
        """The folders of accepted records, ready to commit to a record table."""
        return self.folders.of(ACCEPTED)

    def records(self) -> DataFrame:
        """Return the records parsed from accepted messages."""
        return self.table.read_paths(self.record_folders, RECORD_SCHEMA)

    def delivered_records(self) -> DataFrame:
        """Return the accepted records with their message id and timestamp."""
        return self.table.read_paths(self.record_folders, DELIVERED_RECORD_SCHEMA)

    def rejects(self) -> DataFrame:
        """Return the raw rejected messages with their rejection reason."""
        return self.table.read_paths(self.folders.of(REJECTED), QUARANTINE_SCHEMA)

    def positions(self) -> DataFrame:
        """Return the ``next_offset`` of each topic partition in the batch, across all outcomes."""
        return get_end_offsets(
            self.table.read_paths(self.folders.values(), MESSAGE_SCHEMA)
        )


def ingest_messages(messages: DataFrame, staging: VersionedTable) -> IngestBatch:
    """Validate messages and write the results under the staging table without committing."""
    validated = validate_messages(ensure_min_partitions(messages))
    reject_raw_cols = {
        name: when(col("outcome") == REJECTED, col(name))
        for name in ("msg_key", "msg_value")
    }
    with settings(messages.sparkSession, _CONCURRENT_WRITER_CONF):
        folders = staging.write_split(validated.withColumns(reject_raw_cols), "outcome")
    return IngestBatch(staging, folders)


def bad_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages that fail validation, with the first applicable ``reason``.

    The reasons are no_value, bad_json, missing_field, unknown_source and bad_date.
    """
    validated = validate_messages(ensure_min_partitions(messages))
    return validated.filter(col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.names)


def recover_quarantined(quarantine: VersionedTable, staging: VersionedTable) -> None:
    """Stage quarantined messages that pass lenient validation and keep the rest quarantined.

    The staging append records which quarantine folders were replayed and commits before the
    quarantine is rewritten. A failure in between loses no messages, and retries are idempotent.
    """
    snapshot = quarantine.version()
    note_key = f"replayed from {quarantine.folder.path}"
    replayed_paths = set(staging.version().notes.get(note_key, []))
    if new_paths := [path for path in snapshot.paths if path not in replayed_paths]:
        recovered = validate_messages_leniently(
            quarantine.read_paths(new_paths)
        ).filter("recovered")
        output_path = staging.write(recovered.select(*RECOVERED_SCHEMA.names))
        staging.append([output_path], **{note_key: snapshot.paths})
    remaining = validate_messages_leniently(
        quarantine.read_paths(snapshot.paths)
    ).filter("NOT recovered")
    quarantine.replace(remaining.select(*QUARANTINE_SCHEMA.names), snapshot)


def decode_lot_messages(messages: DataFrame) -> DataFrame:
    """Filter out ping messages by key and decode the remaining keys and values as UTF-8."""
    decoded_cols = {name: decode_utf8(name) for name in ("msg_key", "msg_value")}
    return messages.filter(has_lot_key()).withColumns(decoded_cols)


def explode_payload_fields(messages: DataFrame) -> DataFrame:
    """Explode each payload to one row per top-level field, cleaning values as for records."""
    decoded = decode_lot_messages(ensure_min_partitions(messages))
    return decoded.select("msg_id", explode(parse_object("msg_value"))).select(
        "msg_id",
        col("key").alias("field_name"),
        clean_text("value").alias("field_value"),
    )


def profile_field_history(messages: DataFrame) -> DataFrame:
    """Return message counts and first and last seen times per source, field and JSON type."""
    decoded = decode_lot_messages(ensure_min_partitions(messages))
    payloads = evaluate_once(
        decoded, "payload", parse_object(tag_strings("msg_value"))
    ).select(
        "msg_time",
        untag_string(col("payload")[STRING_TAG + "record_source"]).alias(
            "record_source"
        ),
        "payload",
    )
    is_mandatory = any_of(
        col("record_source").eqNullSafe(p.name)
        & col("field_name").isin(*p.mandatory_fields)
        for p in PROVIDERS
    )
    return (
        payloads.select("msg_time", "record_source", explode("payload"))
        .groupBy(
            "record_source",
            untag_string(col("key")).alias("field_name"),
            json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("mandatory", is_mandatory)
    )


def normalize_auction_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one record per valid message into the staging table and return the loaded rows."""
    staging = create_scratch_table(spark, STAGING, DELIVERED_RECORD_SCHEMA)
    staging.commit(
        ingest_messages(Dataset(spark, data_dir).messages(), staging).record_folders
    )
    return staging.read().drop("msg_time")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that would abort a strict run and return their ids, keys and reasons."""
    quarantine = _build_quarantine_table(Dataset(spark, data_dir))
    return quarantine.read().select(
        "msg_id", decode_utf8("msg_key").alias("msg_key"), "reason"
    )


def replay_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the topic's invalid messages, then stage and return the recoverable ones."""
    staging = create_scratch_table(spark, STAGING, RECOVERED_SCHEMA)
    recover_quarantined(_build_quarantine_table(Dataset(spark, data_dir)), staging)
    return staging.read()


def filter_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's messages, dropping those whose key is NULL or all digits."""
    decoded = decode_lot_messages(Dataset(spark, data_dir).messages())
    return decoded.select("msg_id", "msg_key", "msg_value")


def decode_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the topic's payloads into field/value rows without assuming a fixed schema."""
    return explode_payload_fields(Dataset(spark, data_dir).messages())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's fields and JSON types over time to detect scraper schema drift."""
    return profile_field_history(Dataset(spark, data_dir).messages())


def _build_quarantine_table(dataset: Dataset) -> VersionedTable:
    quarantine = create_scratch_table(dataset.spark, "quarantine", QUARANTINE_SCHEMA)
    quarantine.replace(bad_messages(dataset.messages()))
    return quarantine
