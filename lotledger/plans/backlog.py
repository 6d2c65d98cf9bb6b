"""Consumer lag and message lateness reports for each topic partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, unix_micros

from lotledger.functions.dates import DAY_MICROS, HOUR_MICROS, MINUTE_MICROS
from lotledger.operators.offsets import (
    get_committed_offsets,
    get_end_offsets,
    filter_unread_messages,
)
from lotledger.operators.ordered import with_window_stats
from lotledger.sources.dataset import Dataset

# Delay thresholds for counting late messages, in microseconds.
LATENESS_THRESHOLDS = {
    "late": 0,
    "over_a_minute": MINUTE_MICROS,
    "over_an_hour": HOUR_MICROS,
    "over_a_day": DAY_MICROS,
}


def consumer_lag_by_partition(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Report each partition's committed offset, end offset and backlog of unread messages.

    Offsets may have gaps, so messages are counted rather than derived from the offset difference.
    """
    unread = (
        filter_unread_messages(messages, offsets)
        .groupBy("msg_partition")
        .agg(
            count("*").alias("unread_messages"),
            F.min("msg_time").alias("oldest_unread"),
        )
    )
    end_offsets = get_end_offsets(messages).withColumnRenamed(
        "next_offset", "end_offset"
    )
    return (
        offsets.join(end_offsets, "msg_partition", "full")
        .join(unread, "msg_partition", "left")
        .fillna(0, ["unread_messages"])
    )


def lateness_by_partition(messages: DataFrame) -> DataFrame:
    """Count messages timestamped before one with a lower offset, by partition and delay threshold.

    A stream using a threshold as its watermark delay could drop that many messages. Large
    partitions are split into ranges rather than processed in a single task.
    """
    order_by = ["msg_offset", "msg_id"]
    event_times = messages.select(
        "msg_partition",
        *order_by,
        unix_micros("msg_time").alias("value"),
        lit(1).alias("weight"),
    )
    delay = greatest(col("peak") - col("value"), lit(0))
    return (
        with_window_stats(event_times, ["msg_partition"], order_by)
        .groupBy("msg_partition")
        .agg(
            count("*").alias("messages"),
            *(
                count_if(delay > micros).alias(name)
                for name, micros in LATENESS_THRESHOLDS.items()
            ),
            (F.max(delay) / HOUR_MICROS).alias("longest_delay_hours"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each topic partition's committed offset lags behind its latest message."""
    dataset = Dataset(spark, data_dir)
    return consumer_lag_by_partition(
        dataset.messages(), get_committed_offsets(dataset.offsets())
    )


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages arrive out of order in each partition, and how late they are."""
    return lateness_by_partition(Dataset(spark, data_dir).messages())
