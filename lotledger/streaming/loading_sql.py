"""DuckDB reference SQL for the ingestion streams' output after consuming the whole topic."""

from lotledger.plans.record_sql import (
    HAS_LOT_KEY,
    RECORD_COLUMNS_SQL,
    TARGET,
    TOPIC_CTES,
    upsert,
)

DELIVERED_RECORDS = f"WITH {TOPIC_CTES} SELECT * FROM delivered"

_NEXT_BATCH = "(FROM batches WHERE batch = (SELECT max(merges) + 1 FROM states))"

# Each state includes a sentinel row, so the merge counter advances even if the target is empty.
MONTHLY_MERGED_TARGET = f"""
WITH RECURSIVE {TOPIC_CTES},
batches AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', msg_time AT TIME ZONE 'UTC')) AS batch
    FROM delivered),
marker AS (SELECT false AS is_record, t.* FROM (SELECT 1) LEFT JOIN {TARGET} t ON false),
states AS (
    SELECT 0 AS merges, * FROM (FROM marker UNION ALL SELECT true, * FROM {TARGET})
    UNION ALL
    SELECT (SELECT max(merges) + 1 FROM states), *
    FROM (FROM marker
          UNION ALL SELECT true, * FROM ({upsert("(FROM states WHERE is_record)", _NEXT_BATCH)}))
    WHERE EXISTS {_NEXT_BATCH})
SELECT {RECORD_COLUMNS_SQL} FROM states WHERE is_record AND merges = (SELECT max(merges) FROM states)"""

# Deduplication may keep any duplicate's message ID, so this query lists all candidates.
MESSAGE_IDS_BY_CONTENT = f"""
SELECT decode(msg_key) AS key_text, decode(msg_value) AS value_text, list(msg_id) AS msg_ids
FROM lot_messages WHERE {HAS_LOT_KEY} AND msg_value IS NOT NULL GROUP BY ALL"""
