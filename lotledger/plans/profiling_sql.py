"""DuckDB reference queries for the profiling jobs."""

from lotledger.plans.record_sql import (
    MATCH_KEYS_SQL,
    TARGET,
    all_present,
    parse_iso_date,
)

PRICED_SHARE = f"""
SELECT count(*) AS total_rows,
    count(*) FILTER (regexp_matches(realized_price, '[0-9]')) AS priced_rows,
    100 * priced_rows / nullif(total_rows, 0) AS priced_percent
FROM {TARGET}"""

MISSING_VALUES = f"""
SELECT record_source, column_name,
    count(*) FILTER (cell IS NULL) AS sql_nulls,
    count(*) FILTER (cell = 'null') AS null_texts,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blanks,
    count(*) FILTER (NOT regexp_full_match(cell, 'null| *')) AS present,
    count(DISTINCT cell) FILTER (NOT regexp_full_match(cell, 'null| *')) AS distinct_present
FROM {TARGET} UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (record_source)))
GROUP BY record_source, column_name"""

# Exact counts used to validate the coverage estimates.
EXACT_COVERAGE = f"""
SELECT coalesce(sale_date[1:4], 'all') AS sale_year, count(*) AS records,
    count(DISTINCT ({MATCH_KEYS_SQL})) AS lots, count(DISTINCT artfacts_artist_id) AS artists
FROM {TARGET}
WHERE {all_present("artfacts_artist_id", "lot")} AND {parse_iso_date("sale_date")} IS NOT NULL
GROUP BY ROLLUP (sale_date[1:4])"""

FREQUENT_KEYS = """
SELECT decode(msg_key) AS msg_key, count(*) AS messages,
    (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM lot_messages WHERE msg_key IS NOT NULL
GROUP BY 1 QUALIFY messages * 100 >= total_messages"""
