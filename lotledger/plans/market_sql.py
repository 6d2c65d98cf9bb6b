"""DuckDB reference queries for the typed views and price reports."""

from lotledger.plans.record_sql import (
    USD_AMOUNT_PATTERN,
    MATCH_KEYS_SQL,
    TARGET,
    TOPIC_CTES,
    parse_usd_amount,
    all_present,
    parse_iso_date,
    words,
)
from lotledger.schema import HOUSE, MATCH_KEYS


def _nullable_text_columns(*names: str) -> str:
    return ", ".join(f"nullif(nullif({name}, 'null'), '') AS {name}" for name in names)


_WITH_ESTIMATES = f"""(
    SELECT *, CASE WHEN regexp_full_match(estimate_price, '{USD_AMOUNT_PATTERN}(( - |–){USD_AMOUNT_PATTERN})?')
        THEN regexp_extract_all(estimate_price, '{USD_AMOUNT_PATTERN}') END AS estimates
    FROM {TARGET})"""

TYPED_RECORDS = f"""
SELECT {_nullable_text_columns("record_source")},
    CASE WHEN regexp_full_match(artfacts_artist_id, '[0-9]+')
        THEN try_cast(artfacts_artist_id AS INT) END AS artist_id,
    {_nullable_text_columns("artfacts_artist_name", "title", "medium", "converted_dimension", "category", "lot")},
    {_nullable_text_columns("auction_sale_organization", "auction_sale_title")},
    {parse_iso_date("sale_date")} AS sale_day, year(sale_day)::INT AS sale_year,
    {parse_usd_amount("estimates[1]")} AS estimate_low_usd, {parse_usd_amount("estimates[-1]")} AS estimate_high_usd,
    {parse_usd_amount("realized_price")} AS realized_usd
FROM {_WITH_ESTIMATES}"""

_DIMENSION_PATTERN = r"\d{1,9}(\.\d+)?"

NUMERIC_SIZES = f"""
WITH sizes AS (
    SELECT converted_dimension, count(*) AS records,
        regexp_extract(converted_dimension, '[a-z]+$') AS unit
    FROM {TARGET}
    WHERE regexp_full_match(converted_dimension, '[A-Za-z'' ]*{_DIMENSION_PATTERN}( x {_DIMENSION_PATTERN}){{1,2}}(cm|mm|m)')
    GROUP BY converted_dimension),
scaled AS (
    SELECT *, [CASE unit WHEN 'mm' THEN side::DOUBLE / 10 WHEN 'm' THEN side::DOUBLE * 100
        ELSE side::DOUBLE END FOR side IN regexp_extract_all(converted_dimension, '{_DIMENSION_PATTERN}')] AS cm
    FROM sizes)
SELECT converted_dimension, cm[1] AS height_cm, cm[2] AS width_cm, cm[3] AS depth_cm,
    cm[1] * cm[2] AS area_cm2, records
FROM scaled"""

_LISTING_KEY = f"record_source, {MATCH_KEYS_SQL}, title"

PRICE_HISTORY = f"""
WITH {TOPIC_CTES},
compared AS (
    SELECT *, [estimate_price, realized_price] AS prices, prices IS DISTINCT FROM lag(prices)
        OVER (PARTITION BY {_LISTING_KEY} ORDER BY msg_time, msg_id) AS is_change
    FROM delivered WHERE {all_present(*MATCH_KEYS)}),
numbered AS (
    SELECT *, (count(*) FILTER (is_change)
        OVER (PARTITION BY {_LISTING_KEY} ORDER BY msg_time, msg_id))::INT AS version_no
    FROM compared)
SELECT {_LISTING_KEY}, version_no, estimate_price, realized_price, min(msg_time) AS valid_from,
    lead(min(msg_time)) OVER (PARTITION BY {_LISTING_KEY} ORDER BY version_no) AS valid_to,
    count(*) AS messages
FROM numbered GROUP BY {_LISTING_KEY}, version_no, estimate_price, realized_price"""

YEARLY_RESULTS = f"""
SELECT artfacts_artist_id, year(sale_date::DATE)::INT AS sale_year, count(*) AS lots,
    count(price) AS priced_lots, sum(price)::BIGINT AS total_usd, median(price) AS median_usd,
    max(price) AS top_usd
FROM (SELECT {MATCH_KEYS_SQL}, max({parse_usd_amount("realized_price")}) AS price FROM {TARGET}
      WHERE {all_present("artfacts_artist_id", "lot")} AND {parse_iso_date("sale_date")} IS NOT NULL
      GROUP BY {MATCH_KEYS_SQL})
GROUP BY artfacts_artist_id, sale_year"""

HOUSE_RESULTS = f"""
WITH results AS (
    SELECT array_to_string({words(HOUSE)}, ' ') AS house, {MATCH_KEYS_SQL},
        year({parse_iso_date("sale_date")})::INT AS sale_year, {parse_usd_amount("realized_price")} AS price,
        CASE WHEN regexp_matches(realized_price, '[0-9]') THEN 'sold'
            WHEN lower(trim(realized_price, ' ')) IN ('not sold', 'bought in') THEN 'unsold'
        END AS outcome,
        {parse_usd_amount("estimates[1]")} AS low, {parse_usd_amount("estimates[-1]")} AS high
    FROM {_WITH_ESTIMATES}
    WHERE {all_present("artfacts_artist_id", "lot", HOUSE)} AND sale_year IS NOT NULL),
lots AS (
    FROM results WHERE house <> '' QUALIFY row_number() OVER (PARTITION BY house, {MATCH_KEYS_SQL}
        ORDER BY outcome, price + low IS NULL, price DESC, low DESC, high DESC) = 1)
SELECT house, sale_year, count(*) AS lots, count(*) FILTER (outcome = 'sold') AS sold,
    count(*) FILTER (outcome = 'unsold') AS unsold, count(price + low) AS compared,
    count(*) FILTER (price < low AND price < high) AS below_estimate,
    count(*) FILTER (price > low AND price > high) AS above_estimate,
    sold / nullif(sold + unsold, 0) AS sell_through
FROM lots GROUP BY house, sale_year"""

_ARTWORK_KEY = (
    "artfacts_artist_id",
    "title",
    "artwork_created_date",
    "converted_dimension",
)

RESALES = f"""
WITH sales AS (
    SELECT artfacts_artist_id, lower(title) AS title, artwork_created_date, converted_dimension,
        {parse_iso_date("sale_date")} AS sale_day, max({parse_usd_amount("realized_price")}) AS price_usd
    FROM {TARGET} WHERE {all_present(*_ARTWORK_KEY)} GROUP BY ALL)
SELECT *, lag(sale_day) OVER history AS previous_day, lag(price_usd) OVER history AS previous_usd,
    price_usd / previous_usd AS price_ratio
FROM sales WHERE sale_day IS NOT NULL AND price_usd > 0
WINDOW history AS (PARTITION BY {", ".join(_ARTWORK_KEY)} ORDER BY sale_day)
QUALIFY previous_day IS NOT NULL"""

# Sorted prices per artist, used to validate the approximate quantiles.
SORTED_PRICES = f"""
SELECT artfacts_artist_id, list(price ORDER BY price) AS prices
FROM (SELECT artfacts_artist_id, {parse_usd_amount("realized_price")} AS price FROM {TARGET})
WHERE {all_present("artfacts_artist_id")} AND price IS NOT NULL GROUP BY artfacts_artist_id"""
