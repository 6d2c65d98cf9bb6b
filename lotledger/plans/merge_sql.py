"""DuckDB reference queries for the merge jobs."""

from lotledger.plans.record_sql import (
    IS_MATCH,
    MERGED_RECORD,
    MATCH_JOIN,
    RECORD_COLUMNS_SQL,
    RECORD_ORDER,
    STAGING,
    TARGET,
    either_contains_words,
    upsert,
)
from lotledger.schema import MATCH_COLUMNS, MATCH_TEXT_COLUMNS

MERGED_TARGET = upsert(TARGET, STAGING)

MATCHING_PAIRS = f"""
SELECT t.artfacts_artist_id, t.lot, t.sale_date,
    t.record_source AS target_source, s.record_source AS staged_source,
    t.title AS target_title, s.title AS staged_title,
    t.auction_sale_organization AS target_organization,
    s.auction_sale_organization AS staged_organization,
    t.auction_sale_title AS target_sale_title, s.auction_sale_title AS staged_sale_title
FROM {MATCH_JOIN}"""

MERGED_PAIRS = f"SELECT {MERGED_RECORD} FROM {MATCH_JOIN}"

UNMATCHED_TARGET = (
    f"SELECT * FROM {TARGET} t WHERE NOT EXISTS (FROM {STAGING} s WHERE {IS_MATCH})"
)

UNMATCHED_STAGED = (
    f"SELECT * FROM {STAGING} s WHERE NOT EXISTS (FROM {TARGET} t WHERE {IS_MATCH})"
)


def _replace_null_placeholders(table: str) -> str:
    return f"""SELECT * REPLACE (nullif(lot, '') AS lot)
        FROM (SELECT nullif(COLUMNS(*), 'null') FROM {table})"""


MERGED_WITH_SQL_NULLS = f"""
WITH stored AS ({_replace_null_placeholders(TARGET)}),
staged AS (
    FROM ({_replace_null_placeholders(STAGING)}) WHERE {" AND ".join(f"{name} NOTNULL" for name in MATCH_COLUMNS)})
{upsert("stored", "staged")}"""

MERGED_WITH_BEST_MATCH = f"""
WITH stored AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {TARGET}),
staged AS (
    SELECT *, row_number() OVER (
        ORDER BY record_source IS DISTINCT FROM 'artsy', {RECORD_ORDER}) AS place
    FROM (SELECT DISTINCT * FROM {STAGING}))
{UNMATCHED_TARGET}
UNION ALL (SELECT {MERGED_RECORD} FROM stored t JOIN staged s ON {IS_MATCH}
           QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY place) = 1)
UNION ALL SELECT DISTINCT * FROM ({UNMATCHED_STAGED})"""


def _normalize_leading_zeros(text: str) -> str:
    return f"if(regexp_full_match({text}, '[0-9]+'), '0' || ltrim({text}, '0'), {text})"


_IS_RELAXED_MATCH = " AND ".join(
    [
        f"{_normalize_leading_zeros('t.artfacts_artist_id')} = {_normalize_leading_zeros('s.artfacts_artist_id')}",
        f"{_normalize_leading_zeros('t.lot')} = {_normalize_leading_zeros('s.lot')}",
        "t.sale_date = s.sale_date",
        *(
            either_contains_words(f"t.{name}", f"s.{name}")
            for name in MATCH_TEXT_COLUMNS
        ),
    ]
)

MERGED_BY_RELAXED_RULE = upsert(TARGET, STAGING, _IS_RELAXED_MATCH)

VERSION_DIFF = f"""
SELECT {RECORD_COLUMNS_SQL}, count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after
FROM (SELECT *, true AS is_old FROM {TARGET} UNION ALL SELECT *, false FROM ({MERGED_TARGET}))
GROUP BY {RECORD_COLUMNS_SQL} HAVING rows_before <> rows_after"""
