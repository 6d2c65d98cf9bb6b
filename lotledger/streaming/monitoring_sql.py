"""DuckDB SQL for the expected output of the monitoring streams after consuming the entire topic."""

from lotledger.plans.record_sql import HAS_LOT_KEY, TOPIC_CTES

HOURLY_HEALTH = f"""
WITH {TOPIC_CTES}
SELECT date_trunc('hour', m.msg_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    coalesce(reason, record_source, 'skipped') AS outcome, count(*) AS messages,
    sum(coalesce(octet_length(m.msg_value), 0))::BIGINT AS value_bytes
FROM lot_messages m LEFT JOIN screened USING (msg_id) GROUP BY hour_start, outcome"""

CRAWL_SESSIONS = f"""
WITH gaps AS (
    SELECT decode(msg_key) AS msg_key, msg_time,
        epoch_us(msg_time) - epoch_us(lag(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time))
            > 30 * 60 * 1e6 AS after_gap
    FROM lot_messages WHERE {HAS_LOT_KEY}),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY msg_key ORDER BY msg_time) AS visit
    FROM gaps)
SELECT msg_key, min(msg_time) AS first_time, max(msg_time) AS last_time, count(*) AS messages
FROM numbered GROUP BY msg_key, visit"""
