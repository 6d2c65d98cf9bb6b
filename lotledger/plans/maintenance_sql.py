"""DuckDB reference queries for validating and repairing the record table."""

from lotledger.plans.record_sql import (
    IS_MATCH,
    MATCH_KEYS_SQL,
    RECORD_COLUMNS_SQL,
    RECORD_ORDER,
    TARGET,
    clean_value,
    digits,
    all_present,
    metric_size,
    connected_components_ctes,
    parse_iso_date,
    sale_date,
)
from lotledger.schema import MATCH_KEYS, RECORD_COLUMNS

_CHECKS = {
    "record_source": "record_source IN ('mutualart', 'artsy')",
    "artfacts_artist_id": """artfacts_artist_id = 'null'
        OR (regexp_full_match(artfacts_artist_id, '0|[1-9][0-9]*')
            AND try_cast(artfacts_artist_id AS INT) IS NOT NULL)""",
    "lot": "regexp_full_match(lot, '[0-9]*')",
    "sale_date": f"sale_date = 'null' OR {parse_iso_date('sale_date')} IS NOT NULL",
    "auction_sale_organization": "true",
    "auction_sale_title": "true",
}

VIOLATIONS = " UNION ALL ".join(
    f"SELECT {MATCH_KEYS_SQL}, '{name}' AS column_name, {name} AS bad_value"
    f" FROM {TARGET} WHERE {name} IS NULL OR NOT ({check})"
    for name, check in _CHECKS.items()
)

_REPAIRS = {
    **{name: f"coalesce(t.{name}, 'null')" for name in RECORD_COLUMNS},
    "lot": digits("coalesce(t.lot, '')"),
    "sale_date": f"coalesce(nullif({sale_date('raw_date')}, 'null'), t.sale_date, 'null')",
    "converted_dimension": f"coalesce(t.converted_dimension, {metric_size('raw_size')})",
}

REPAIRED_RECORDS = f"""
SELECT {RECORD_COLUMNS_SQL}
FROM (SELECT {", ".join(f"{value} AS {name}" for name, value in _REPAIRS.items())}, stored
      FROM (SELECT *, [{RECORD_COLUMNS_SQL}] AS stored, {clean_value("sale_date")} AS raw_date,
                {clean_value("dimension")} AS raw_size FROM {TARGET}) t)
WHERE [{RECORD_COLUMNS_SQL}] IS DISTINCT FROM stored"""

RECORDS_WITH_NEW_ARTIST_ID = rf"""
WITH parsed AS (
    SELECT *, nullif(regexp_extract(artfacts_artist_id, '^\s*0*(\d+)(\.0+)?\s*$', 1), '') AS own
    FROM {TARGET}),
majorities AS (
    SELECT record_source, source_artist_id, own AS usual FROM parsed
    WHERE {all_present("record_source", "source_artist_id", "own")}
    GROUP BY record_source, source_artist_id, own
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY record_source, source_artist_id))
SELECT * EXCLUDE (own, usual) REPLACE (coalesce(own, usual) AS artfacts_artist_id)
FROM parsed LEFT JOIN majorities USING (record_source, source_artist_id)
WHERE coalesce(own, usual) <> coalesce(parsed.artfacts_artist_id, '')"""

DISTINCT_RECORDS = f"SELECT *, count(*) AS copies FROM {TARGET} GROUP BY ALL"

DEDUPLICATED_MATCHES = f"""
WITH RECURSIVE numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS node FROM {TARGET}),
matches AS MATERIALIZED (
    SELECT t.node AS a, s.node AS b FROM numbered t JOIN numbered s ON {IS_MATCH}
    WHERE {all_present(*(f"t.{key}" for key in MATCH_KEYS))}),
links AS MATERIALIZED (SELECT a, b FROM matches UNION SELECT b, a FROM matches),
{connected_components_ctes("numbered", "links")}
SELECT {RECORD_COLUMNS_SQL}, count(*) OVER (PARTITION BY root) AS records
FROM numbered JOIN roots USING (node)
QUALIFY row_number() OVER (PARTITION BY root ORDER BY record_source IS DISTINCT FROM 'artsy',
    {" + ".join(f"{all_present(name)}::INT" for name in RECORD_COLUMNS)} DESC, {RECORD_ORDER}) = 1"""
