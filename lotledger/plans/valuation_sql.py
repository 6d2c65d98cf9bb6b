"""DuckDB reference SQL for the comparable sales search."""

from lotledger.plans.record_sql import (
    STAGING,
    TARGET,
    parse_usd_amount,
    all_present,
    parse_iso_date,
)

_DIMENSION_PATTERN = r"\d{1,9}(\.\d+)?"


def _comparable_items(table: str) -> str:
    return rf"""
    SELECT artfacts_artist_id, coalesce(lot, '') AS lot, {parse_iso_date("sale_date")} AS sale_day,
        regexp_extract(lower(medium), '[\p{{L}}\p{{N}}]+') AS technique,
        round(sides[1]::DECIMAL(30, 20) * factor)::BIGINT AS height_mm,
        round(sides[2]::DECIMAL(30, 20) * factor)::BIGINT AS width_mm,
        max({parse_usd_amount("realized_price")}) AS price
    FROM (SELECT *, regexp_extract_all(converted_dimension, '{_DIMENSION_PATTERN}') AS sides,
              CASE right(converted_dimension, 2) WHEN 'mm' THEN 1 WHEN 'cm' THEN 10 ELSE 1000 END
                  AS factor
          FROM {table}
          WHERE regexp_full_match(
              converted_dimension, '[A-Za-z'' ]*{_DIMENSION_PATTERN}( x {_DIMENSION_PATTERN}){{1,2}}(cm|mm|m)'))
    WHERE {all_present("artfacts_artist_id", "medium")} AND technique <> '' GROUP BY ALL"""


COMPARABLES = f"""
SELECT artfacts_artist_id, s.lot, s.sale_day, technique, s.height_mm, s.width_mm,
    (row_number() OVER (
        PARTITION BY artfacts_artist_id, s.lot, s.sale_day, technique, s.height_mm, s.width_mm
        ORDER BY abs(s.height_mm - t.height_mm) + abs(s.width_mm - t.width_mm),
            t.sale_day DESC, t.price DESC, t.lot, t.height_mm, t.width_mm))::INT AS comp_rank,
    t.lot AS comp_lot, t.sale_day AS comp_sale_day, t.height_mm AS comp_height_mm,
    t.width_mm AS comp_width_mm, t.price AS comp_price_usd,
    abs(s.height_mm - t.height_mm) + abs(s.width_mm - t.width_mm) AS distance_mm
FROM ({_comparable_items(STAGING)}) s JOIN ({_comparable_items(TARGET)}) t USING (artfacts_artist_id, technique)
WHERE t.sale_day < s.sale_day AND t.price > 0
QUALIFY comp_rank <= 5"""
