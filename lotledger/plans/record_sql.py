"""Shared DuckDB SQL for validating, normalizing, matching and merging records."""

from lotledger.providers import PROVIDERS, Provider
from lotledger.schema import MATCH_KEYS, MATCH_TEXT_COLUMNS, RECORD_COLUMNS

TARGET = "merged_auction_record"
STAGING = "incoming_auction_record"
ALL_RECORDS = f"(SELECT * FROM {TARGET} UNION ALL SELECT * FROM {STAGING})"

RECORD_COLUMNS_SQL = ", ".join(RECORD_COLUMNS)
MATCH_KEYS_SQL = ", ".join(MATCH_KEYS)
RECORD_ORDER = ", ".join(f"{name} NULLS LAST" for name in RECORD_COLUMNS)
HAS_LOT_KEY = "NOT coalesce(regexp_full_match(decode(msg_key), '[0-9]+'), true)"
USD_AMOUNT_PATTERN = r"US\$\d{1,3}(,\d{3}){0,3}"
GROUPED_DIGITS_PATTERN = r"\d{1,3}(,\d{3})*"

_MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"
_NUMBER_PATTERN = r"(\d*(?:[.,]\d+)?)"
# Matches consecutive sizes: label, two numbers, an optional third with its separator, and the unit.
_SIZE_PATTERN = (
    rf"(?:\b([A-Za-z'' .]*).*?{_NUMBER_PATTERN}\s*[x×by]\s*{_NUMBER_PATTERN}"
    rf"(\s*[x×by]\s*{_NUMBER_PATTERN})?\s*(cm|mm|m)\b)+"
)


def all_present(*texts: str) -> str:
    """Build a predicate checking that none of ``texts`` is NULL, 'null' or empty."""
    return (
        "("
        + " AND ".join(f"coalesce({text}, '') NOT IN ('null', '')" for text in texts)
        + ")"
    )


def words(text: str) -> str:
    """Build SQL that tokenizes ``text`` into sorted, distinct, lowercase words."""
    return rf"list_sort(list_distinct(regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')))"


def contains(text: str, other: str) -> str:
    """Build a predicate checking that every word of ``other`` occurs in ``text``."""
    return f"list_has_all({words(text)}, {words(other)})"


def either_contains_words(text: str, other: str) -> str:
    """Build a predicate checking that either string contains every word of the other."""
    return f"({contains(text, other)} OR {contains(other, text)})"


def clean_value(text: str) -> str:
    """Build SQL that replaces a missing scraped value with 'null' and removes line feeds."""
    return f"replace(coalesce(nullif({text}, ''), 'null'), chr(10), '')"


def parse_iso_date(text: str) -> str:
    """Build SQL that parses a valid yyyy-MM-dd date, yielding NULL for anything else."""
    is_iso_format = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'"
    )
    return f"CASE WHEN {is_iso_format} THEN try_cast({text} AS DATE) END"


def digits(text: str) -> str:
    """Build SQL that keeps only the ASCII digits of ``text``."""
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def parse_usd_amount(text: str) -> str:
    """Build SQL that parses a single USD amount, yielding NULL for anything else."""
    return f"CASE WHEN regexp_full_match({text}, '{USD_AMOUNT_PATTERN}') THEN {digits(text)}::BIGINT END"


def relabel_as_usd(text: str) -> str:
    """Build SQL that reformats the amounts in a cleaned price with a 'US$' prefix."""
    amounts = f"['US$' || amount FOR amount IN regexp_extract_all({text}, '{GROUPED_DIGITS_PATTERN}')]"
    return (
        rf"if(regexp_matches({text}, '\d'), array_to_string({amounts}, ' - '), {text})"
    )


def _let(name: str, value: str, body: str) -> str:
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def _parse_date_fragment(fragment: str) -> str:
    tokens = f"string_split(rtrim({fragment}, ' '), ' ')"
    capitalized = f"array_to_string([upper(w[1]) || w[2:] FOR w IN {tokens}], ' ')"
    date_parts = rf"""CASE
        WHEN regexp_full_match(p, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){{2}}\.\d{{3}}Z')
            THEN [p[1:4]::INT, p[6:7]::INT, p[9:10]::INT]
        WHEN regexp_full_match(p, '\d\d ... \d{{4}}')
            THEN [p[8:11]::INT, list_position({_MONTHS}, p[4:6]), p[1:2]::INT]
        WHEN regexp_full_match(p, '... \d\d, \d{{4}}')
            THEN [p[9:12]::INT, list_position({_MONTHS}, p[1:3]), p[5:6]::INT] END"""
    parsed_date = """CASE WHEN n[1] > 0 AND n[2] BETWEEN 1 AND 12 AND n[3] BETWEEN 1 AND 31
        THEN least(make_date(n[1], n[2], 1) + n[3] - 1, last_day(make_date(n[1], n[2], 1))) END"""
    return _let("n", _let("p", capitalized, date_parts), parsed_date)


def sale_date(text: str) -> str:
    """Build SQL for a cleaned sale date as yyyy-MM-dd: 'null' if missing, NULL if unparseable."""
    has_end_date = "len(list_filter(pieces[2:], lambda rest: rest <> '')) > 0"
    dates = f"[{_parse_date_fragment('piece')} FOR piece IN pieces[1:if({has_end_date}, 2, 1)]]"
    end_date = _let(
        "days", dates, "CASE WHEN days[1] IS NOT NULL THEN days[-1]::VARCHAR END"
    )
    fragments = f"string_split({text}, ' - ')"
    return f"if({text} = 'null', 'null', {_let('pieces', fragments, end_date)})"


def metric_size(text: str) -> str:
    """Build SQL that extracts the metric size from cleaned text, in compact form."""
    groups = f"regexp_extract({text}, '{_SIZE_PATTERN}', ['label', 'a', 'b', 'third', 'c', 'unit'])"
    size = r"""g.label || g.a || if(regexp_matches(g.a, '^\d'), ' x ', '') || g.b
        || if(g.third <> '' AND regexp_matches(g.b, '^\d'), ' x ', '') || g.c || g.unit"""
    normalized = f"replace(replace(trim({size}), 'null', ''), ',', '.')"
    return _let("g", groups, f"if(g.unit = '', 'null', {normalized})")


def _record_projection(provider: Provider, template: str) -> str:
    """Build the select list for the 17 record columns after ``record_source``.

    ``template`` turns a field name into the SQL expression that reads it.
    """
    values = dict.fromkeys(RECORD_COLUMNS[1:], "'null'")
    values |= {
        name: clean_value(template.format(field))
        for name, field in provider.fields.items()
    }
    values["lot"] = digits(values["lot"])
    values["sale_date"] = sale_date(values["sale_date"])
    values["converted_dimension"] = metric_size(values["dimension"])
    if provider.relabel_prices:
        for price in ("estimate_price", "realized_price"):
            values[price] = relabel_as_usd(values[price])
    return ", ".join(f"{value} AS {name}" for name, value in values.items())


def records_from_payloads(payloads: str) -> str:
    """Build a query for the ID, time and record of each payload with a known ``record_source``."""
    field_template = "(payload ->> '{}')"
    return " UNION ALL ".join(
        f"SELECT msg_id, msg_time, record_source, {_record_projection(provider, field_template)}"
        f" FROM {payloads} WHERE record_source = '{provider.name}'"
        for provider in PROVIDERS
    )


_IS_MISSING_FIELD = " OR ".join(
    f"record_source = '{p.name}' AND NOT list_has_all(json_keys(payload), {[*p.mandatory_fields]})"
    for p in PROVIDERS
)

# CTEs: payloads (messages with a lot key), screened (adds the rejection reason, if any) and
# delivered (records parsed from the valid messages).
TOPIC_CTES = f"""
payloads AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(decode(msg_value)) THEN
        CASE WHEN json_type(decode(msg_value)) = 'OBJECT' THEN decode(msg_value) END END AS payload
    FROM lot_messages WHERE {HAS_LOT_KEY}),
screened AS MATERIALIZED (
    SELECT *, CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN payload IS NULL THEN 'bad_json'
        WHEN NOT list_contains(json_keys(payload), 'record_source') THEN 'missing_field'
        WHEN record_source NOT IN ('mutualart', 'artsy') THEN 'unknown_source'
        WHEN {_IS_MISSING_FIELD} THEN 'missing_field'
        WHEN {sale_date("raw_date")} IS NULL THEN 'bad_date' END AS reason
    FROM (SELECT *, {clean_value("(payload ->> 'record_source')")} AS record_source,
                 {clean_value("(payload ->> 'sale_date')")} AS raw_date FROM payloads)),
delivered AS MATERIALIZED ({records_from_payloads("(FROM screened WHERE reason IS NULL)")})"""

# One record per listing in the provider dumps. Unparseable sale dates become NULL.
LISTINGS = "({})".format(
    " UNION ALL ".join(
        f"SELECT scrape_id, '{p.name}' AS record_source, {_record_projection(p, 'dump.{}')}"
        f" FROM {p.dump_table} dump"
        for p in PROVIDERS
    )
)

KEYS_EQUAL = " AND ".join(f"t.{name} = s.{name}" for name in MATCH_KEYS)
WORDS_CONTAINED = " AND ".join(
    contains(f"t.{name}", f"s.{name}") for name in MATCH_TEXT_COLUMNS
)
IS_MATCH = f"{KEYS_EQUAL} AND {WORDS_CONTAINED}"
MATCH_JOIN = f"{TARGET} t JOIN {STAGING} s ON {IS_MATCH}"


def merged_value(name: str) -> str:
    """Build SQL for a column's value after merging target row ``t`` with staged row ``s``."""
    if name in (*MATCH_KEYS, "category"):
        return f"t.{name}"
    if name == "edition":
        return "coalesce(t.edition, s.edition)"
    if name in ("record_source", "source_artist_id"):
        return f"if(t.record_source = 'artsy', t.{name}, s.{name})"
    return f"if(t.record_source = 'artsy', coalesce(t.{name}, s.{name}), s.{name})"


MERGED_RECORD = ", ".join(f"{merged_value(name)} AS {name}" for name in RECORD_COLUMNS)


def upsert(target: str, staged: str, match_condition: str = IS_MATCH) -> str:
    """Build a query that unions unmatched target rows, merged pairs and unmatched staged rows."""
    return f"""
    SELECT {RECORD_COLUMNS_SQL} FROM {target} t WHERE NOT EXISTS (FROM {staged} s WHERE {match_condition})
    UNION ALL SELECT {MERGED_RECORD} FROM {target} t JOIN {staged} s ON {match_condition}
    UNION ALL SELECT {RECORD_COLUMNS_SQL} FROM {staged} s WHERE NOT EXISTS (FROM {target} t WHERE {match_condition})"""


def connected_components_ctes(nodes: str, edges: str) -> str:
    """Build recursive CTEs ending in ``roots``, which maps each node to its smallest reachable node."""
    return f"""
    reach(node, other) AS (
        SELECT node, node FROM {nodes}
        UNION SELECT reach.node, b FROM reach JOIN {edges} ON a = reach.other),
    roots AS (SELECT node, min(other) AS root FROM reach GROUP BY node)"""
