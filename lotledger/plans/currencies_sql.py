"""DuckDB reference query for the USD price conversion."""

from lotledger.plans.dumps_sql import CONFORMED_LISTINGS, PRICE_AMOUNTS
from lotledger.plans.record_sql import MATCH_KEYS_SQL, all_present, parse_iso_date
from lotledger.schema import MATCH_KEYS

DOLLAR_PRICES = f"""
WITH listed AS MATERIALIZED (
    SELECT *, year({parse_iso_date("sale_date")})::INT AS sale_year
    FROM ({PRICE_AMOUNTS}) LEFT JOIN ({CONFORMED_LISTINGS}) USING (record_source, scrape_id)),
estimates AS (
    SELECT {MATCH_KEYS_SQL}, title, sale_year, currency, max(low_amount) AS amount FROM listed
    WHERE field_name = 'estimate_price' AND low_amount > 0 AND {all_present(*MATCH_KEYS, "title")}
    GROUP BY ALL),
quoted AS (
    SELECT other.currency, other.sale_year AS rate_year,
        list_sort(list(usd.amount / other.amount)) AS quotes
    FROM estimates usd JOIN estimates other USING ({MATCH_KEYS_SQL}, title)
    WHERE usd.currency = 'USD' AND other.currency <> 'USD' GROUP BY ALL)
SELECT record_source, scrape_id, field_name, listed.currency, rate_year,
    if(listed.currency = 'USD', 1,
        (quotes[(len(quotes) + 1) // 2] + quotes[len(quotes) // 2 + 1]) / 2) AS usd_rate,
    low_amount * usd_rate AS low_usd, high_amount * usd_rate AS high_usd
FROM listed LEFT JOIN quoted ON listed.currency = quoted.currency AND sale_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_source, scrape_id, field_name
    ORDER BY abs(sale_year - rate_year), rate_year) = 1"""
