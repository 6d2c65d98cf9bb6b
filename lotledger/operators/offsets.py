"""Committed topic offsets, used to find unread messages and to resume the next run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct

from lotledger.operators.skew import lookup_join

# Up to this many offsets are pushed down as a filter, so Parquet can skip data already consumed.
MAX_OFFSETS_IN_FILTER = 1000


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each partition's last committed ``next_offset``, even if it rewinds an earlier one."""
    latest = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("msg_partition").agg(
        latest["next_offset"].alias("next_offset")
    )


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``next_offset`` after consuming all of ``messages``."""
    return messages.groupBy("msg_partition").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def filter_unread_messages(
    messages: DataFrame, offsets: DataFrame, max_in_filter: int = MAX_OFFSETS_IN_FILTER
) -> DataFrame:
    """Keep messages at or past their partition's committed offset, or all if it has none."""
    offset_rows = offsets.select("msg_partition", "next_offset").take(max_in_filter + 1)
    if len(offset_rows) > max_in_filter:
        joined = lookup_join(messages, offsets, ["msg_partition"])
        is_unread = "next_offset IS NULL OR msg_offset >= next_offset"
        return joined.filter(is_unread).select(messages.columns)
    predicates = (
        f"(msg_partition != {part} OR msg_offset >= {start})"
        for part, start in offset_rows
    )
    return messages.filter(" AND ".join(predicates) or "true")


def advance_offsets(offsets: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Return the rows to commit: ``end_offsets`` plus the existing offsets of other partitions."""
    unchanged = offsets.join(end_offsets, "msg_partition", "left_anti")
    return end_offsets.unionByName(unchanged).withColumn(
        "committed_at", current_timestamp()
    )
