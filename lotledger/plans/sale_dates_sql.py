"""DuckDB reference query for sale date imputation."""

from lotledger.plans.record_sql import (
    STAGING,
    TARGET,
    clean_value,
    all_present,
    parse_iso_date,
    sale_date,
    words,
)
from lotledger.schema import HOUSE, RECORD_COLUMNS, SALE_TITLE

_FILLED_DATE = (
    "if(last_day - first_day <= 7, last_day::VARCHAR, sale_date) AS sale_date"
)

UNDATED_RECORDS = f"""
WITH records AS MATERIALIZED (
    SELECT *, {words(HOUSE)} AS house, {words(SALE_TITLE)} AS sale,
        {all_present(HOUSE, SALE_TITLE)} AND len(house) > 0 AND len(sale) > 0 AS is_named,
        {clean_value("sale_date")} AS raw_date
    FROM (SELECT 'target' AS table_name, * FROM {TARGET}
          UNION ALL SELECT 'staging', * FROM {STAGING})),
undated AS (FROM records WHERE NOT {all_present("sale_date")}),
donors AS MATERIALIZED (
    SELECT DISTINCT house, sale, coalesce(
        {parse_iso_date("sale_date")}, try_cast({sale_date("raw_date")} AS DATE)) AS sale_day
    FROM records WHERE is_named),
spans AS (
    SELECT u.house, u.sale, u.is_named, min(sale_day) AS first_day, max(sale_day) AS last_day
    FROM (SELECT DISTINCT house, sale, is_named FROM undated WHERE is_named) u
    JOIN donors d ON list_has_all(d.house, u.house) AND list_has_all(d.sale, u.sale)
    GROUP BY ALL)
SELECT table_name,
    {", ".join(_FILLED_DATE if name == "sale_date" else name for name in RECORD_COLUMNS)},
    CASE WHEN last_day IS NULL THEN 'no_donor' WHEN last_day - first_day > 7 THEN 'ambiguous'
        ELSE 'filled' END AS outcome
FROM undated LEFT JOIN spans USING (house, sale, is_named)"""
