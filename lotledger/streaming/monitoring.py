"""Streaming jobs that monitor the scrapers: hourly ingest metrics and crawl sessions per key."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    octet_length,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from lotledger.functions.dates import MINUTE_MICROS, epoch_period_index, utc_hour
from lotledger.functions.text import decode_utf8
from lotledger.operators.normalize import SKIPPED, has_lot_key, validate_messages
from lotledger.sources.dataset import Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table
from lotledger.streaming.runner import replay
from lotledger.streaming.sinks import get_latest_rows, write_updates

HOURLY_SCHEMA = (
    StructType()
    .add("hour_start", TimestampType())
    .add("outcome", StringType())
    .add("messages", LongType())
    .add("value_bytes", LongType())
)
_HOURLY_KEY = ("hour_start", "outcome")

ACTIVITY_SCHEMA = (
    StructType()
    .add("msg_key", StringType())
    .add("slot", LongType())
    .add("first_time", TimestampType())
    .add("last_time", TimestampType())
    .add("messages", LongType())
)
_ACTIVITY_KEY = ("msg_key", "slot")

# A gap longer than this between consecutive messages for a key ends the crawl session.
SESSION_GAP_MICROS = 30 * MINUTE_MICROS


def count_outcomes(messages: DataFrame, hourly: VersionedTable) -> DataStreamWriter:
    """Aggregate message and byte counts by UTC hour and outcome.

    The outcome is the record source, the rejection reason, or skipped.
    """
    outcome = when(col("outcome") == SKIPPED, SKIPPED).otherwise(
        coalesce("reason", "record_source")
    )
    counts_df = (
        validate_messages(messages)
        .groupBy(utc_hour("msg_time").alias("hour_start"), outcome.alias("outcome"))
        .agg(
            count("*").alias("messages"),
            F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
        )
    )
    return write_updates(counts_df, hourly, _HOURLY_KEY)


def get_hourly_health(hourly: VersionedTable) -> DataFrame:
    """Return the latest counts from the table written by :func:`count_outcomes`."""
    return get_latest_rows(hourly.read(), _HOURLY_KEY)


def track_activity(messages: DataFrame, activity: VersionedTable) -> DataStreamWriter:
    """Track the first timestamp, last timestamp and message count per key and 30-minute slot.

    All messages in a slot belong to the same session, so sessions can be derived from slots alone.
    Unlike a session window, slots allow partial aggregation before the shuffle and need no
    watermark.
    """
    slots_df = (
        messages.filter(has_lot_key())
        .groupBy(
            decode_utf8("msg_key").alias("msg_key"),
            epoch_period_index("msg_time", SESSION_GAP_MICROS).alias("slot"),
        )
        .agg(
            F.min("msg_time").alias("first_time"),
            F.max("msg_time").alias("last_time"),
            count("*").alias("messages"),
        )
    )
    return write_updates(slots_df, activity, _ACTIVITY_KEY)


def get_current_sessions(activity: VersionedTable) -> DataFrame:
    """Return the current sessions per key from the table written by :func:`track_activity`."""
    # A key has at most 48 slots per day regardless of message volume, which bounds partition size.
    key_window = Window.partitionBy("msg_key").orderBy("slot")
    gap_micros = unix_micros("first_time") - unix_micros(
        lag("last_time").over(key_window)
    )
    return (
        get_latest_rows(activity.read(), _ACTIVITY_KEY)
        .withColumn("after_gap", gap_micros > SESSION_GAP_MICROS)
        .withColumn("session", count_if("after_gap").over(key_window))
        .groupBy("msg_key", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and count delivered, skipped and rejected messages per hour."""
    hourly = create_scratch_table(spark, "ingest_health", HOURLY_SCHEMA)
    replay(Dataset(spark, data_dir), partial(count_outcomes, hourly=hourly))
    return get_hourly_health(hourly)


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and group each key's messages into crawl sessions."""
    activity = create_scratch_table(spark, "crawl_activity", ACTIVITY_SCHEMA)
    replay(Dataset(spark, data_dir), partial(track_activity, activity=activity))
    return get_current_sessions(activity)
