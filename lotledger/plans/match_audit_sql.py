"""DuckDB reference queries for the match rule audit reports."""

from lotledger.plans.merge_sql import UNMATCHED_STAGED
from lotledger.plans.record_sql import (
    IS_MATCH,
    MATCH_KEYS_SQL,
    KEYS_EQUAL,
    STAGING,
    TARGET,
    WORDS_CONTAINED,
    contains,
    all_present,
    either_contains_words,
    parse_iso_date,
    words,
)
from lotledger.schema import MATCH_COLUMNS, MATCH_KEYS, MATCH_TEXT_COLUMNS

FAN_OUT_KEYS = f"""
WITH stored AS MATERIALIZED (SELECT *, row_number() OVER () AS target_no FROM {TARGET}),
staged AS MATERIALIZED (SELECT *, row_number() OVER () AS staged_no FROM {STAGING}),
matched AS (
    SELECT t.artfacts_artist_id, t.lot, t.sale_date, target_no, staged_no,
        count(*) OVER (PARTITION BY target_no) AS per_target,
        count(*) OVER (PARTITION BY staged_no) AS per_staged
    FROM stored t JOIN staged s ON {IS_MATCH})
SELECT {MATCH_KEYS_SQL}, count(DISTINCT target_no) AS target_rows, count(DISTINCT staged_no) AS staged_rows,
    count(*) AS pairs, max(per_target) AS most_per_target, max(per_staged) AS most_per_staged
FROM matched GROUP BY {MATCH_KEYS_SQL} HAVING most_per_target > 1 OR most_per_staged > 1"""

_NAME_PAIRS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, t.{name} AS target_text, s.{name} AS staged_text
    FROM {TARGET} t JOIN {STAGING} s ON {KEYS_EQUAL}
    WHERE {all_present(*(f"t.{key}" for key in MATCH_KEYS))}"""
    for name in MATCH_TEXT_COLUMNS
)

NAME_MISMATCHES = f"""
SELECT *,
    array_to_string(list_filter({words("staged_text")},
        lambda word: NOT list_contains({words("target_text")}, word)), ' ') AS missing_words,
    {contains("staged_text", "target_text")} AS reverse_holds
FROM (SELECT *, count(*) AS pairs FROM ({_NAME_PAIRS}) GROUP BY ALL)
WHERE NOT {contains("target_text", "staged_text")}"""

_STAGED_MATCH_COLUMNS = ", ".join(f"s.{name}" for name in MATCH_COLUMNS)

NEAR_DATE_MATCHES = f"""
SELECT {_STAGED_MATCH_COLUMNS}, t.sale_date AS target_sale_date,
    (({parse_iso_date("t.sale_date")}) - ({parse_iso_date("s.sale_date")}))::INT AS shift_days
FROM ({UNMATCHED_STAGED}) s
JOIN {TARGET} t ON t.artfacts_artist_id = s.artfacts_artist_id AND t.lot = s.lot
WHERE abs(shift_days) BETWEEN 1 AND 7 AND {WORDS_CONTAINED}
QUALIFY row_number() OVER (PARTITION BY {_STAGED_MATCH_COLUMNS} ORDER BY abs(shift_days), shift_days) = 1"""

TOP_KEYS_BY_PAIR_COUNT = f"""
SELECT row_number() OVER (ORDER BY target_rows * staged_rows DESC, {MATCH_KEYS_SQL})::INT AS key_rank,
    {MATCH_KEYS_SQL}, target_rows, staged_rows, target_rows * staged_rows AS candidate_pairs,
    NOT {all_present(*MATCH_KEYS)} AS has_placeholder
FROM (SELECT {MATCH_KEYS_SQL}, count(*) AS target_rows FROM {TARGET} GROUP BY ALL)
JOIN (SELECT {MATCH_KEYS_SQL}, count(*) AS staged_rows FROM {STAGING} GROUP BY ALL) USING ({MATCH_KEYS_SQL})
QUALIFY key_rank <= 100"""

_EQUAL_KEYS = [
    f"target_{name} = staged_{name}" for name in ("artist_id", "lot", "sale_date")
]
_TEXT_PAIRS = [
    (f"target_{name}", f"staged_{name}") for name in ("organization", "sale_title")
]
_RULES = {
    "key_only": _EQUAL_KEYS,
    "one_way": _EQUAL_KEYS + [contains(*pair) for pair in _TEXT_PAIRS],
    "either_way": _EQUAL_KEYS + [either_contains_words(*pair) for pair in _TEXT_PAIRS],
}

RULE_SCORES = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name,
        count(*) FILTER (accepted AND same_lot) AS true_positives,
        count(*) FILTER (accepted AND NOT same_lot) AS false_positives,
        count(*) FILTER (NOT accepted AND same_lot) AS false_negatives,
        count(*) FILTER (NOT accepted AND NOT same_lot) AS true_negatives,
        true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
        true_positives / nullif(true_positives + false_negatives, 0) AS match_recall
    FROM (SELECT same_lot, coalesce({" AND ".join(predicates)}, false) AS accepted FROM match_reviews)"""
    for name, predicates in _RULES.items()
)
