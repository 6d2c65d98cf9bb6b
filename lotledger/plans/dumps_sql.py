"""DuckDB reference queries for the provider dump jobs."""

from lotledger.plans.record_sql import (
    GROUPED_DIGITS_PATTERN,
    MATCH_KEYS_SQL,
    LISTINGS,
    clean_value,
    digits,
    all_present,
    metric_size,
    sale_date,
    upsert,
    words,
)
from lotledger.schema import MATCH_KEYS

CONFORMED_LISTINGS = f"SELECT * FROM {LISTINGS} WHERE sale_date IS NOT NULL"

REBUILT_TARGET = f"""
WITH listed AS MATERIALIZED ({CONFORMED_LISTINGS}),
earlier AS (FROM listed WHERE record_source = 'mutualart'),
later AS (FROM listed WHERE record_source = 'artsy')
{upsert("earlier", "later")}"""

RELABELLED_PRICES = f"""
SELECT scrape_id, estimate_price, realized_price
FROM {LISTINGS} WHERE record_source = 'mutualart'"""

LOT_DIGITS = f"SELECT record_source, scrape_id, lot FROM {LISTINGS}"

SALE_DATES = f"SELECT record_source, scrape_id, sale_date FROM {LISTINGS}"

METRIC_SIZES = f"SELECT record_source, scrape_id, converted_dimension FROM {LISTINGS}"

_CURRENCY_PATTERN = r"US\$|USD|HK\$|HKD|€|EUR|£|GBP|¥|JPY|CHF|\$"
_AMOUNT_PATTERN = r"\d+(,\d{3})*(\.\d\d)?"

_PRICE_CTES = f"""
texts AS (
    FROM (SELECT 'mutualart' AS record_source, scrape_id, estimate_price, realized_price
          FROM mutualart_lots
          UNION ALL SELECT 'artsy', scrape_id, estimate_price, realized_price FROM artsy_lots)
    UNPIVOT INCLUDE NULLS (price FOR field_name IN (estimate_price, realized_price))),
stripped AS (
    SELECT *, regexp_extract(price, '{_CURRENCY_PATTERN}') AS marker,
        translate(regexp_replace(price, '{_CURRENCY_PATTERN}', '', 'g'), ' ' || chr(10), '') AS bare
    FROM texts),
prices AS (
    SELECT *,
        CASE WHEN regexp_full_match(bare, '{_AMOUNT_PATTERN}([-–]{_AMOUNT_PATTERN})?')
            THEN regexp_split_to_array(replace(bare, ',', ''), '[-–]') END AS amounts,
        CASE WHEN amounts IS NULL THEN NULL
            WHEN marker IN ('US$', '$') THEN 'USD' WHEN marker = 'HK$' THEN 'HKD'
            WHEN marker = '€' THEN 'EUR' WHEN marker = '£' THEN 'GBP'
            WHEN marker = '¥' THEN 'JPY' ELSE nullif(marker, '') END AS currency
    FROM stripped)"""

PRICE_AMOUNTS = f"""
WITH {_PRICE_CTES}
SELECT record_source, scrape_id, field_name, currency,
    amounts[1]::DOUBLE AS low_amount, amounts[-1]::DOUBLE AS high_amount
FROM prices"""

RELABEL_ERRORS = f"""
WITH {_PRICE_CTES}
SELECT field_name, currency, count(*) AS prices, count(*) FILTER (is_split) AS split_prices,
    count(*) FILTER (is_split OR currency <> 'USD') AS misstated
FROM (SELECT *,
          len(regexp_extract_all({clean_value("price")}, '{GROUPED_DIGITS_PATTERN}')) > len(amounts) AS is_split
      FROM prices WHERE record_source = 'mutualart' AND amounts IS NOT NULL)
GROUP BY field_name, currency"""

PROVIDER_OVERLAP = f"""
WITH latest AS MATERIALIZED (
    FROM ({CONFORMED_LISTINGS}) WHERE {all_present(*MATCH_KEYS)}
    QUALIFY row_number() OVER (PARTITION BY record_source, {MATCH_KEYS_SQL} ORDER BY scrape_id DESC) = 1)
SELECT artfacts_artist_id,
    count(*) FILTER (a.scrape_id IS NULL) AS only_mutualart,
    count(*) FILTER (m.scrape_id IS NULL) AS only_artsy,
    count(*) FILTER (m.scrape_id IS NOT NULL AND a.scrape_id IS NOT NULL) AS in_both,
    count(*) FILTER ({all_present("m.title", "a.title")}
        AND {words("m.title")} <> {words("a.title")}) AS title_conflicts,
    count(*) FILTER ({all_present("m.converted_dimension", "a.converted_dimension")}
        AND m.converted_dimension <> a.converted_dimension) AS size_conflicts
FROM (FROM latest WHERE record_source = 'mutualart') m
FULL JOIN (FROM latest WHERE record_source = 'artsy') a USING ({MATCH_KEYS_SQL})
GROUP BY artfacts_artist_id"""

_RAW_LISTINGS = """(
    SELECT 'mutualart' AS record_source, scrape_id, artfacts_artist_id AS raw_artist,
        lot AS raw_lot, sale_date AS raw_date, artwork_size AS raw_size
    FROM mutualart_lots
    UNION ALL SELECT 'artsy', scrape_id, artfacts_artist_id, lot_number, sale_date, dimension
    FROM artsy_lots)"""


def _extract_first_size(units: str) -> str:
    side = r"\d{1,6}([.,]\d{1,6})?( \d\d?/[1-9]\d?)?"
    size = rf"({side}( ?({units})\.?)? ?(x|×|by) ?){{1,2}}{side} ?({units})"
    return rf"nullif(regexp_extract(spaced, '(?:^|[^\d.,/])({size})($|\PL)', 1), '')"


_CM_PER_UNIT = "MAP {'mm': 1e-1, 'cm': 1e0, 'm': 1e2, 'in': 2.54e0, 'inches': 2.54e0}"

_SIZE_CTES = rf"""
stated AS MATERIALIZED (
    SELECT *, lower(regexp_replace(raw_size, '[\s\v\xa0]+', ' ', 'g')) AS spaced,
        coalesce({_extract_first_size("cm|mm|m")}, {_extract_first_size("inches|in")}) AS size
    FROM {_RAW_LISTINGS}),
split AS MATERIALIZED (
    SELECT *, [regexp_extract(side, '([\d.,]+)(?: (\d+)/(\d+))? ?([a-z]*)', ['n', 'a', 'b', 'unit'])
        FOR side IN regexp_split_to_array(size, 'x|×|by')] AS sides
    FROM stated),
sizes AS (
    SELECT *, [
        (replace(s.n, ',', if(regexp_full_match(s.n, '[1-9]\d?\d?,\d\d\d'), '', '.'))::DOUBLE
            + coalesce(try_cast(s.a AS DOUBLE) / try_cast(s.b AS DOUBLE), 0))
        * {_CM_PER_UNIT}[if(s.unit = '', sides[-1].unit, s.unit)] FOR s IN sides] AS cm
    FROM split)"""

STATED_SIZES = f"""
WITH {_SIZE_CTES}
SELECT record_source, scrape_id, cm[1] AS height_cm, cm[2] AS width_cm, cm[3] AS depth_cm
FROM sizes"""

_STORED_DIMENSION_PATTERN = r"\d{1,9}(\.\d+)?"

SIZE_PARSING_AUDIT = f"""
WITH {_SIZE_CTES},
compacted AS MATERIALIZED (SELECT *, {metric_size(clean_value("raw_size"))} AS compact FROM sizes)
SELECT record_source,
    CASE WHEN size IS NULL THEN if(compact = 'null', 'no_size', 'guessed')
        WHEN compact = 'null' THEN 'missed'
        WHEN regexp_full_match(compact, '[A-Za-z'' ]*{_STORED_DIMENSION_PATTERN}( x {_STORED_DIMENSION_PATTERN})+[cm]?m')
            AND [round(side, 6) FOR side IN cm]
                = [round(side::DOUBLE * {_CM_PER_UNIT}[regexp_extract(compact, '[cm]?m$')], 6)
                   FOR side IN regexp_extract_all(compact, '{_STORED_DIMENSION_PATTERN}')] THEN 'kept'
        ELSE 'misread' END AS finding,
    count(*) AS listings, min(scrape_id) AS example_scrape_id
FROM compacted GROUP BY ALL"""

LOT_LABEL_COLLISIONS = rf"""
SELECT {MATCH_KEYS_SQL}, count(*) AS listings, count(DISTINCT label) AS labels, min(label) AS first_label,
    max(label) AS last_label
FROM (SELECT {clean_value("raw_artist")} AS artfacts_artist_id, {digits("raw_lot")} AS lot,
          {sale_date(clean_value("raw_date"))} AS sale_date,
          trim(regexp_replace(lower({clean_value("raw_lot")}), '^\D+|[^\pL\pN]+', ' ', 'g')) AS label
      FROM {_RAW_LISTINGS})
WHERE {all_present(*MATCH_KEYS)} GROUP BY {MATCH_KEYS_SQL} HAVING labels > 1"""
