"""Normalize topic messages and provider dumps into auction records, without shuffling."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    json_object_keys,
    lit,
    lower,
    size,
    substring,
    trim,
    when,
)

from lotledger.functions.dates import normalize_sale_date, real_date
from lotledger.functions.dimensions import metric_size
from lotledger.functions.payloads import parse_json_fields
from lotledger.functions.prices import relabel_as_usd
from lotledger.functions.text import (
    any_of,
    clean_text,
    is_digits,
    lot_digits,
    decode_utf8,
)
from lotledger.operators.frames import evaluate_once, union_all
from lotledger.providers import PAYLOAD_FIELDS, PROVIDER_NAMES, PROVIDERS
from lotledger.schema import (
    DELIVERED_RECORD_SCHEMA,
    NULL_PLACEHOLDER,
    PRICE_COLUMNS,
    RECORD_COLUMNS,
)

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"

RECOVERABLE_REASONS = ("unknown_source", "missing_field", "bad_date")

_SCRAPED_COLUMNS = [
    name for name in RECORD_COLUMNS if any(name in p.fields for p in PROVIDERS)
]


def has_lot_key() -> Column:
    """Check whether a message may describe a lot. NULL or all-digit keys mark ping messages."""
    return col("msg_key").isNotNull() & ~is_digits(col("msg_key").cast("string"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Return every message with its ``outcome``, rejection ``reason`` and record columns.

    The reason is the first failing check among no_value, bad_json, missing_field, unknown_source
    and bad_date. The record columns are only valid for accepted messages. Also supports
    streaming DataFrames.
    """
    cleaned = _clean_raw_values(
        _extract_raw_values(messages, _payload_source()), _sale_date()
    )
    validated = evaluate_once(cleaned, "reason", _rejection_reason())
    return validated.select(
        *messages.columns, _validation_outcome(), "reason", *_record_columns()
    )


def normalize_messages(messages: DataFrame) -> DataFrame:
    """Return a normalized record for each valid message, with the message ID and timestamp."""
    validated = validate_messages(messages.filter(has_lot_key()))
    return validated.filter("reason IS NULL").select(DELIVERED_RECORD_SCHEMA.names)


def validate_messages_leniently(quarantined: DataFrame) -> DataFrame:
    """Revalidate quarantined messages with relaxed rules, adding record columns and ``recovered``.

    The source is trimmed and lowercased, and missing fields are treated as null. An unparseable
    sale date falls back to its leading yyyy-MM-dd date, or to 'null' if it has none.
    """
    raw = _extract_raw_values(quarantined, lower(trim(_payload_source())))
    leading_date = real_date(substring(clean_text("sale_date"), 1, len("yyyy-MM-dd")))
    sale_date = coalesce(
        _sale_date(), leading_date.cast("string"), lit(NULL_PLACEHOLDER)
    )
    is_recoverable = col("reason").isin(*RECOVERABLE_REASONS)
    recovered = (is_recoverable & col("record_source").isin(*PROVIDER_NAMES)).alias(
        "recovered"
    )
    return _clean_raw_values(raw, sale_date).select(
        *quarantined.columns, recovered, *_record_columns()
    )


def align_dumps(dumps: Mapping[str, DataFrame]) -> DataFrame:
    """Union dumps, keyed by provider name, mapping their raw fields to record column names."""
    return union_all(
        dumps[provider.name].selectExpr(
            "scrape_id",
            f"'{provider.name}' AS record_source",
            *(
                f"{provider.fields.get(n, 'string(NULL)')} AS {n}"
                for n in _SCRAPED_COLUMNS
            ),
        )
        for provider in PROVIDERS
        if provider.name in dumps
    )


def normalize_listings(listings: DataFrame) -> DataFrame:
    """Return a record and ``scrape_id`` for each aligned listing with a parseable sale date."""
    dated = _clean_raw_values(listings, _sale_date()).filter("sale_date IS NOT NULL")
    return dated.select("scrape_id", *_record_columns())


def find_undated_listings(listings: DataFrame) -> DataFrame:
    """Return the aligned listings that normalization drops for an unparseable sale date."""
    return listings.filter(_sale_date().isNull())


def _extract_raw_values(messages: DataFrame, source: Column) -> DataFrame:
    """Parse each message's ``payload`` and extract its raw values into record columns."""
    return (
        evaluate_once(messages, "payload", _parse_payload())
        .withColumn("record_source", source)
        .withColumns(_payload_columns())
    )


def _clean_raw_values(raw: DataFrame, sale_date: Column) -> DataFrame:
    """Clean the raw values and replace the scraped date with the ``sale_date`` expression."""
    return evaluate_once(raw, "sale_date", sale_date).withColumns(_cleaned_columns())


def _value_by_source(values: Mapping[str, Column]) -> Column:
    """Select the value for the row's ``record_source``, or NULL if that source has none."""
    first, *rest = (
        (col("record_source") == name, value) for name, value in values.items()
    )
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


# Building the expressions below takes thousands of JVM calls, which a stream would repeat for
# every micro-batch, so each is cached per process.


@cache
def _parse_payload() -> Column:
    return when(
        has_lot_key(), parse_json_fields(decode_utf8("msg_value"), PAYLOAD_FIELDS)
    )


@cache
def _payload_source() -> Column:
    return clean_text("payload.record_source")


@cache
def _payload_columns() -> dict[str, Column]:
    def extract_field(name: str) -> Column:
        providers = (provider for provider in PROVIDERS if name in provider.fields)
        return _value_by_source(
            {p.name: col(f"payload.{p.fields[name]}") for p in providers}
        )

    return {name: extract_field(name) for name in _SCRAPED_COLUMNS}


@cache
def _cleaned_columns() -> dict[str, Column]:
    return {name: clean_text(name) for name in _SCRAPED_COLUMNS if name != "sale_date"}


@cache
def _sale_date() -> Column:
    return normalize_sale_date(clean_text("sale_date"))


def _is_missing_any_field(fields: tuple[str, ...]) -> Column:
    """Check for missing fields. They parse as NULL, so JSON keys are only listed if one is NULL."""
    has_null_field = any_of(col(f"payload.{field}").isNull() for field in fields)
    missing = array_except(
        lit(list(fields)), json_object_keys(decode_utf8("msg_value"))
    )
    return has_null_field & (size(missing) > 0)


@cache
def _rejection_reason() -> Column:
    is_incomplete = _value_by_source(
        {p.name: _is_missing_any_field(p.mandatory_fields) for p in PROVIDERS}
    )
    return (
        when(~has_lot_key(), None)
        .when(col("msg_value").isNull(), "no_value")
        .when(col("payload").isNull(), "bad_json")
        .when(
            is_incomplete.otherwise(_is_missing_any_field(("record_source",))),
            "missing_field",
        )
        .when(~col("record_source").isin(*PROVIDER_NAMES), "unknown_source")
        .when(col("sale_date").isNull(), "bad_date")
    )


@cache
def _validation_outcome() -> Column:
    return (
        when(~has_lot_key(), SKIPPED)
        .when(col("reason").isNull(), ACCEPTED)
        .otherwise(REJECTED)
        .alias("outcome")
    )


@cache
def _record_columns() -> list[Column]:
    should_relabel = col("record_source").isin(
        [p.name for p in PROVIDERS if p.relabel_prices]
    )
    derived = {
        "lot": lot_digits("lot"),
        "category": lit(NULL_PLACEHOLDER),
        "converted_dimension": metric_size("dimension"),
    }
    for price in PRICE_COLUMNS:
        derived[price] = coalesce(
            relabel_as_usd(when(should_relabel, col(price))), price
        )
    return [derived.get(name, col(name)).alias(name) for name in RECORD_COLUMNS]
