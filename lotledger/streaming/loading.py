"""Streaming ingestion jobs that normalize, upsert or deduplicate the topic's messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, sha2, unhex, xxhash64
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lotledger.functions.text import decode_utf8
from lotledger.operators.normalize import has_lot_key
from lotledger.plans.ingest import ingest_messages
from lotledger.plans.merge import merge_into
from lotledger.schema import (
    DELIVERED_RECORD_SCHEMA,
    MESSAGE_SCHEMA,
    QUARANTINE_SCHEMA,
    string_fields,
)
from lotledger.sources.dataset import STAGING, Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table
from lotledger.streaming.runner import batch_by_utc_month, replay
from lotledger.streaming.sinks import (
    append_batch_idempotently,
    build_commit_metadata,
    is_batch_committed,
    write_batches,
)

MESSAGE_OCCURRENCE_SCHEMA = StructType(
    [*string_fields(["msg_key", "msg_value"]), MESSAGE_SCHEMA["msg_id"]]
)

# Number of salt buckets that spread a message's duplicates across tasks in the first dedup stage.
_NUM_BUCKETS = 1024


def append_records(
    messages: DataFrame, records: VersionedTable, quarantine: VersionedTable
) -> DataStreamWriter:
    """Append records from valid messages to ``records`` and invalid messages to ``quarantine``."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_result = ingest_messages(batch_df, records)
        append_batch_idempotently(
            quarantine, batch_id, [quarantine.write(ingest_result.rejects())]
        )
        append_batch_idempotently(records, batch_id, ingest_result.record_folders)

    return messages.writeStream.foreachBatch(ingest_batch)


def merge_batches(
    messages: DataFrame,
    staging: VersionedTable,
    target: VersionedTable,
    quarantine: VersionedTable,
) -> DataStreamWriter:
    """Stage each micro-batch and merge it into the target table, atomically and exactly once.

    No other job may write to ``staging``: on restart, the stream merges what it had staged there.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_metadata = build_commit_metadata(target, batch_id)
        if not is_batch_committed(staging, batch_id):
            ingest_result = ingest_messages(batch_df, staging)
            append_batch_idempotently(
                quarantine, batch_id, [quarantine.write(ingest_result.rejects())]
            )
            staging.commit(ingest_result.record_folders, **commit_metadata)
        if not is_batch_committed(target, batch_id):
            merge_into(target, staging.read(), **commit_metadata)

    return messages.writeStream.foreachBatch(merge_batch)


def append_first_sightings(
    messages: DataFrame, sightings: VersionedTable
) -> DataStreamWriter:
    """Append messages deduplicated by key and value, no matter how late a duplicate arrives.

    The state store holds a digest of each message instead of its payload. A frequently resent
    message would be a hot key, so a salted first stage passes on at most one copy per bucket.
    """
    digest = unhex(sha2(concat(unhex(sha2("msg_key", 256)), "msg_value"), 256))
    deduplicated_df = (
        messages.filter(has_lot_key() & col("msg_value").isNotNull())
        .select(
            decode_utf8("msg_key").alias("msg_key"),
            decode_utf8("msg_value").alias("msg_value"),
            "msg_id",
            digest.alias("digest"),
            pmod(xxhash64("msg_id"), lit(_NUM_BUCKETS)).alias("lane"),
        )
        .dropDuplicates(["digest", "lane"])
        .dropDuplicates(["digest"])
    )
    return write_batches(
        deduplicated_df.select(MESSAGE_OCCURRENCE_SCHEMA.names), sightings
    )


def stream_normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into record and quarantine tables, and return the records."""
    records = create_scratch_table(spark, "records", DELIVERED_RECORD_SCHEMA)
    quarantine = create_scratch_table(spark, "quarantine", QUARANTINE_SCHEMA)
    job = partial(append_records, records=records, quarantine=quarantine)
    replay(Dataset(spark, data_dir), job)
    return records.read()


def stream_upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the target table in monthly micro-batches, and return the table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.working_table()
    job = partial(
        merge_batches,
        staging=create_scratch_table(spark, STAGING),
        target=target,
        quarantine=create_scratch_table(spark, "quarantine", QUARANTINE_SCHEMA),
    )
    replay(dataset, job, batch_by_utc_month())
    return target.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of deduplicated messages, and return that table."""
    deduplicated_table = create_scratch_table(
        spark, "first_sightings", MESSAGE_OCCURRENCE_SCHEMA
    )
    job = partial(append_first_sightings, sightings=deduplicated_table)
    replay(Dataset(spark, data_dir), job)
    return deduplicated_table.read()
