"""DuckDB SQL reference queries for the consumer lag and message lateness reports."""

from lotledger.plans.sync_sql import COMMITTED_OFFSETS

CONSUMER_LAG_BY_PARTITION = f"""
SELECT msg_partition, next_offset, max(msg_offset) + 1 AS end_offset,
    count(*) FILTER (is_unread) AS unread_messages,
    min(msg_time) FILTER (is_unread) AS oldest_unread
FROM (SELECT *, msg_offset >= coalesce(next_offset, msg_offset) AS is_unread
      FROM lot_messages FULL JOIN ({COMMITTED_OFFSETS}) USING (msg_partition))
GROUP BY msg_partition, next_offset"""

LATENESS_BY_PARTITION = """
SELECT msg_partition, count(*) AS messages, count(*) FILTER (micros > 0) AS late,
    count(*) FILTER (micros > 60e6) AS over_a_minute,
    count(*) FILTER (micros > 3600e6) AS over_an_hour,
    count(*) FILTER (micros > 86400e6) AS over_a_day,
    max(micros) / 3600e6 AS longest_delay_hours
FROM (SELECT msg_partition, epoch_us(max(msg_time) OVER so_far) - epoch_us(msg_time) AS micros
      FROM lot_messages WINDOW so_far AS (PARTITION BY msg_partition ORDER BY msg_offset, msg_id))
GROUP BY msg_partition"""
