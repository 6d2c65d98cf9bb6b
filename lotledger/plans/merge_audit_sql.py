"""DuckDB reference queries for the merge audit reports."""

from lotledger.plans.merge_sql import UNMATCHED_STAGED, UNMATCHED_TARGET
from lotledger.plans.record_sql import (
    IS_MATCH,
    MATCH_KEYS_SQL,
    MATCH_JOIN,
    TARGET,
    TOPIC_CTES,
    all_present,
    merged_value,
)
from lotledger.schema import RECORD_COLUMNS

PLANNED_ACTIONS = f"""
SELECT merge_action, target_source, staged_source, count(*) AS row_count
FROM (SELECT 'merged' AS merge_action, t.record_source AS target_source,
          s.record_source AS staged_source FROM {MATCH_JOIN}
      UNION ALL SELECT 'kept', record_source, NULL FROM ({UNMATCHED_TARGET})
      UNION ALL SELECT 'inserted', NULL, record_source FROM ({UNMATCHED_STAGED}))
GROUP BY ALL"""

_PAIR_VALUES = f"""
SELECT t.artfacts_artist_id, t.lot, t.sale_date,
    unnest({list(RECORD_COLUMNS)}) AS column_name,
    unnest([{", ".join(f"t.{name}" for name in RECORD_COLUMNS)}]) AS old_value,
    unnest([{", ".join(map(merged_value, RECORD_COLUMNS))}]) AS new_value,
    unnest([{", ".join(f"s.{name}" for name in RECORD_COLUMNS)}]) AS staged_value
FROM {MATCH_JOIN}"""

CHANGED_VALUES = f"""
SELECT {MATCH_KEYS_SQL}, column_name, old_value, new_value
FROM ({_PAIR_VALUES}) WHERE old_value IS DISTINCT FROM new_value"""

COLUMN_CHANGE_COUNTS = f"""
SELECT column_name,
    count(*) FILTER (NOT {all_present("old_value")} AND {all_present("new_value")}) AS filled,
    count(*) FILTER ({all_present("old_value")} AND NOT {all_present("new_value")}) AS lost,
    count(*) FILTER ({all_present("old_value", "new_value")} AND old_value <> new_value) AS replaced,
    count(*) FILTER (NOT {all_present("old_value")} AND NOT {all_present("new_value")}
        AND {all_present("staged_value")}) AS ignored
FROM (SELECT unnest({list(RECORD_COLUMNS)}) AS column_name)
LEFT JOIN ({_PAIR_VALUES}) USING (column_name)
GROUP BY column_name"""

TARGET_LAG = f"""
WITH {TOPIC_CTES},
checked AS (
    SELECT (msg_time AT TIME ZONE 'UTC')::DATE AS msg_day, record_source, realized_price,
        EXISTS (FROM {TARGET} t WHERE {IS_MATCH}) AS is_stored,
        EXISTS (FROM {TARGET} t WHERE {IS_MATCH} AND t.realized_price = s.realized_price) AS agrees
    FROM delivered s)
SELECT msg_day, record_source, count(*) AS records, count(*) FILTER (NOT is_stored) AS missing,
    count(*) FILTER (is_stored AND NOT agrees AND {all_present("realized_price")}) AS price_differs
FROM checked GROUP BY msg_day, record_source"""
