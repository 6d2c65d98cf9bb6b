"""DuckDB reference queries for the ingest jobs."""

from lotledger.plans.record_sql import (
    HAS_LOT_KEY,
    RECORD_COLUMNS_SQL,
    TOPIC_CTES,
    clean_value,
    parse_iso_date,
    records_from_payloads,
)
from lotledger.providers import PROVIDERS

NORMALIZED_RECORDS = (
    f"WITH {TOPIC_CTES} SELECT msg_id, {RECORD_COLUMNS_SQL} FROM delivered"
)

BAD_MESSAGES = f"""
WITH {TOPIC_CTES}
SELECT msg_id, decode(msg_key) AS msg_key, reason FROM screened WHERE reason IS NOT NULL"""

RECOVERED_RECORDS = f"""
WITH {TOPIC_CTES},
eased AS (
    SELECT * REPLACE (lower(trim(record_source, ' ')) AS record_source)
    FROM screened WHERE reason IN ('unknown_source', 'missing_field', 'bad_date'))
SELECT msg_id, reason, r.* EXCLUDE (msg_id, msg_time)
    REPLACE (coalesce(sale_date, ({parse_iso_date("raw_date[1:10]")})::VARCHAR, 'null') AS sale_date)
FROM ({records_from_payloads("eased")}) r JOIN eased USING (msg_id)"""

DECODED_LOT_MESSAGES = f"""
SELECT msg_id, decode(msg_key) AS msg_key, decode(msg_value) AS msg_value
FROM lot_messages WHERE {HAS_LOT_KEY}"""

PAYLOAD_FIELDS = f"""
WITH {TOPIC_CTES}
SELECT msg_id, field.key AS field_name, {clean_value("(field.value ->> '$')")} AS field_value
FROM payloads, json_each(payload) field"""

_IS_MANDATORY = " OR ".join(
    f"(record_source = '{p.name}' AND field_name IN {p.mandatory_fields})"
    for p in PROVIDERS
)

FIELD_HISTORY = f"""
WITH {TOPIC_CTES},
fields AS (
    SELECT msg_time, field.key AS field_name,
        CASE WHEN json_type(payload, 'record_source') = 'VARCHAR'
            THEN payload ->> 'record_source' END AS record_source,
        CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(field.type)
            ELSE 'number' END AS json_type
    FROM payloads, json_each(payload) field)
SELECT record_source, field_name, json_type, count(*) AS messages, min(msg_time) AS first_seen,
    max(msg_time) AS last_seen, coalesce({_IS_MANDATORY}, false) AS mandatory
FROM fields GROUP BY record_source, field_name, json_type"""
