"""DuckDB SQL for the expected output of the lot streams after consuming the entire topic."""

from lotledger.plans.record_sql import (
    IS_MATCH,
    MATCH_KEYS_SQL,
    TARGET,
    TOPIC_CTES,
    all_present,
    either_contains_words,
    words,
)
from lotledger.schema import HOUSE, MATCH_KEYS, SALE_TITLE

NEW_LOT_ALERTS = f"""
WITH {TOPIC_CTES}
SELECT msg_id, msg_time, record_source, {MATCH_KEYS_SQL}, title, {HOUSE}, {SALE_TITLE}
FROM delivered s WHERE NOT EXISTS (FROM {TARGET} t WHERE {IS_MATCH})"""

PROVIDER_PAIRS = f"""
WITH {TOPIC_CTES}
SELECT m.msg_id AS mutualart_msg_id, a.msg_id AS artsy_msg_id,
    m.msg_time AS mutualart_time, a.msg_time AS artsy_time, {MATCH_KEYS_SQL}
FROM delivered m JOIN delivered a USING ({MATCH_KEYS_SQL})
WHERE m.record_source = 'mutualart' AND a.record_source = 'artsy' AND {all_present(*MATCH_KEYS)}
    AND abs(epoch_us(m.msg_time) - epoch_us(a.msg_time)) <= 168 * 3600 * 1e6
    AND {either_contains_words(f"m.{HOUSE}", f"a.{HOUSE}")}"""

LOT_SURVIVORS = f"""
WITH {TOPIC_CTES},
placed AS (
    SELECT * REPLACE (first_value(edition) OVER in_time AS edition),
        count(*) OVER one_lot AS messages, row_number() OVER in_time AS place,
        min(msg_id) OVER one_lot AS lot_id
    FROM delivered
    WINDOW one_lot AS (PARTITION BY {MATCH_KEYS_SQL}, {words(HOUSE)}, {words(SALE_TITLE)}),
        in_time AS (one_lot ORDER BY msg_time, msg_id))
SELECT * EXCLUDE (msg_time, place, lot_id) FROM placed
QUALIFY place = coalesce(
    min(place) FILTER (record_source = 'artsy') OVER (PARTITION BY lot_id), messages)"""
