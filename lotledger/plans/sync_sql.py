"""DuckDB reference queries for the sync jobs."""

from lotledger.plans.record_sql import (
    IS_MATCH,
    MATCH_KEYS_SQL,
    MERGED_RECORD,
    RECORD_COLUMNS_SQL,
    STAGING,
    TARGET,
    TOPIC_CTES,
    all_present,
    upsert,
    words,
)
from lotledger.schema import MATCH_KEYS, MATCH_TEXT_COLUMNS

SYNCED_TARGET = f"WITH {TOPIC_CTES} {upsert(TARGET, 'delivered')}"

STRICT_RUN_OUTCOME = f"""
WITH {TOPIC_CTES}, synced AS ({upsert(TARGET, "delivered")}),
bad AS (
    SELECT count(*) AS bad_messages, min(msg_id) AS first_bad_msg_id,
        arg_min(reason, msg_id) AS first_reason
    FROM screened WHERE reason IS NOT NULL)
SELECT if(bad_messages > 0, 'aborted', 'committed') AS outcome, bad.*,
    if(bad_messages > 0, (SELECT count(*) FROM {STAGING}), (SELECT count(*) FROM delivered))
        AS staging_rows,
    if(bad_messages > 0, (SELECT count(*) FROM {TARGET}), (SELECT count(*) FROM synced))
        AS target_rows
FROM bad"""

RERUN_GROWTH = f"""
WITH {TOPIC_CTES},
first_run AS MATERIALIZED ({upsert(TARGET, "delivered")}),
second_run AS ({upsert("first_run", "delivered")})
SELECT artfacts_artist_id, count(*) FILTER (runs = 0) AS rows_before,
    count(*) FILTER (runs = 1) AS rows_after_first, count(*) FILTER (runs = 2) AS rows_after_second
FROM (SELECT artfacts_artist_id, 0 AS runs FROM {TARGET}
      UNION ALL SELECT artfacts_artist_id, 1 FROM first_run
      UNION ALL SELECT artfacts_artist_id, 2 FROM second_run)
GROUP BY artfacts_artist_id"""

COMMITTED_OFFSETS = """
SELECT * FROM consumer_offsets
QUALIFY row_number() OVER (
    PARTITION BY msg_partition ORDER BY committed_at DESC, next_offset DESC) = 1"""

INCREMENTALLY_SYNCED_TARGET = f"""
WITH {TOPIC_CTES},
unread AS (
    SELECT msg_id FROM lot_messages LEFT JOIN ({COMMITTED_OFFSETS}) USING (msg_partition)
    WHERE next_offset IS NULL OR msg_offset >= next_offset),
staged AS MATERIALIZED (FROM delivered SEMI JOIN unread USING (msg_id))
{upsert(TARGET, "staged")}"""

_ARTWORK_KEY = f"if({all_present(*MATCH_KEYS)}, [], {words('title')}) AS work"
_IS_SAME_ARTWORK = f"{IS_MATCH} AND t.work = s.work"
_STORED_NAMES = ", ".join(f"t.{name} AS {name}" for name in MATCH_TEXT_COLUMNS)

TARGET_WITH_LATEST_SCRAPES = f"""
WITH {TOPIC_CTES},
stored AS MATERIALIZED (SELECT *, {_ARTWORK_KEY}, row_number() OVER () AS row_no FROM {TARGET}),
ranked AS (
    SELECT *, {_ARTWORK_KEY}, row_number() OVER (
        ORDER BY record_source <> 'artsy', msg_time DESC, msg_id DESC) AS place
    FROM delivered),
staged AS MATERIALIZED (
    FROM ranked QUALIFY place = min(place)
        OVER (PARTITION BY {MATCH_KEYS_SQL}, work, {", ".join(map(words, MATCH_TEXT_COLUMNS))})),
new_lots AS (
    FROM staged s WHERE NOT EXISTS (FROM stored t WHERE {_IS_SAME_ARTWORK})
        AND NOT EXISTS (FROM staged t WHERE {_IS_SAME_ARTWORK} AND t.place <> s.place)),
winners AS (
    SELECT row_no, s.* REPLACE ({_STORED_NAMES}) FROM stored t JOIN staged s ON {_IS_SAME_ARTWORK}
    QUALIFY s.place = min(s.place) OVER (PARTITION BY row_no))
SELECT {RECORD_COLUMNS_SQL} FROM stored ANTI JOIN winners USING (row_no)
UNION ALL SELECT {MERGED_RECORD} FROM stored t JOIN winners s USING (row_no)
UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM (
    SELECT s.* REPLACE ({_STORED_NAMES}) FROM new_lots t JOIN staged s ON {_IS_SAME_ARTWORK}
    QUALIFY s.place = min(s.place) OVER (PARTITION BY t.place))"""
