"""Readers for the topic of scraped messages, from Kafka or a Parquet archive.

A location is either ``kafka://host:port[,host:port]/topic`` or the path of Parquet files with the
message schema. Kafka requires Spark's ``spark-sql-kafka-0-10`` package on the classpath.
"""

import json
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft

from lotledger.operators.offsets import filter_unread_messages
from lotledger.schema import MESSAGE_SCHEMA

# Kafka has no message IDs, so one is packed from the partition and this many bits of offset.
_OFFSET_BITS = 44
# Kafka partitions are few and skewed, so each is split into tasks of at most this many messages.
_MESSAGES_PER_TASK = 250_000
# Sentinel that Spark's Kafka source interprets as a partition's earliest offset.
_EARLIEST_OFFSET = -2


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently in the topic, from the earliest offset."""
    if options := kafka_options(location):
        return from_kafka_rows(spark.read.format("kafka").options(**options).load())
    return spark.read.schema(MESSAGE_SCHEMA).parquet(location, recursiveFileLookup=True)


def read_topic_from(
    spark: SparkSession, location: str, positions: DataFrame
) -> DataFrame:
    """Read each partition from its ``next_offset`` (inclusive), or in full if it has none.

    Only those messages are fetched from Kafka, and an archive scan skips earlier offsets.
    """
    if options := kafka_options(location):
        options |= starting_offsets(
            options, kafka_partitions(spark, options), positions
        )
        return from_kafka_rows(spark.read.format("kafka").options(**options).load())
    return filter_unread_messages(read_topic(spark, location), positions)


def stream_topic(
    spark: SparkSession, location: str, batch_size: int | None = None
) -> DataFrame:
    """Read the topic as a stream, starting from the earliest offset.

    ``batch_size`` limits the number of Kafka messages or archive files per micro-batch.
    """
    if options := kafka_options(location):
        options |= {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )
    options = {"maxFilesPerTrigger": str(batch_size)} if batch_size else {}
    # By default, the file source ignores files over a week older than the newest it has seen.
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
        maxFileAge="36500d", **options
    )
    return reader.parquet(location, recursiveFileLookup=True)


def kafka_options(location: str) -> dict[str, str] | None:
    """Return the reader options for a Kafka URL, or None for any other location."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return None
    return {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": url.path.lstrip("/"),
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
    }


def kafka_partitions(spark: SparkSession, options: dict[str, str]) -> list[int]:
    """Fetch the topic's current partition IDs using the AdminClient from Spark's Kafka package."""
    config = spark._jvm.java.util.Properties()
    config.setProperty("bootstrap.servers", options["kafka.bootstrap.servers"])
    topic = options["subscribe"]
    with closing(
        spark._jvm.org.apache.kafka.clients.admin.AdminClient.create(config)
    ) as admin:
        topic_description = admin.describeTopics([topic]).allTopicNames().get()[topic]
        return [
            partition_info.partition()
            for partition_info in topic_description.partitions()
        ]


def starting_offsets(
    options: dict[str, str], partitions: list[int], positions: DataFrame
) -> dict[str, str]:
    """Build ``startingOffsets`` from ``positions``. Spark requires it to list every partition."""
    committed_df = positions.filter(col("msg_partition").isin(partitions)).dropna(
        subset="next_offset"
    )
    offsets = dict.fromkeys(partitions, _EARLIEST_OFFSET)
    offsets.update(committed_df.select("msg_partition", "next_offset").collect())
    return {"startingOffsets": json.dumps({options["subscribe"]: offsets})}


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    partition = col("partition").cast("bigint")
    return rows.select(
        (shiftleft(partition, _OFFSET_BITS) + col("offset")).alias("msg_id"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        partition.alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
    )
