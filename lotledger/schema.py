"""Schemas for the tables that the jobs read."""

from collections.abc import Collection, Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Sentinel string for a missing value in a record. Unlike SQL NULL, it compares equal to itself.
NULL_PLACEHOLDER = "null"

# Auction record columns, in table order. All are strings.
RECORD_COLUMNS = (
    "record_source",
    "artfacts_artist_id",
    "source_artist_id",
    "artfacts_artist_name",
    "title",
    "artwork_created_date",
    "medium",
    "dimension",
    "edition",
    "estimate_price",
    "realized_price",
    "lot",
    "auction_sale_organization",
    "sale_date",
    "category",
    "auction_sale_title",
    "location",
    "converted_dimension",
)

ARTIST = "artfacts_artist_id"
HOUSE = "auction_sale_organization"
SALE_TITLE = "auction_sale_title"
PRICE_COLUMNS = ("estimate_price", "realized_price")

# Title and medium are free text. The other columns usually hold a number, a date or a name.
SHORT_COLUMNS = tuple(
    name for name in RECORD_COLUMNS if name not in ("title", "medium")
)

# Composite key that identifies an artist in the record's source provider.
PROVIDER_ID = ("record_source", "source_artist_id")

# Records of the same lot match exactly on the keys and by token on the text columns.
MATCH_KEYS = (ARTIST, "lot", "sale_date")
MATCH_TEXT_COLUMNS = (HOUSE, SALE_TITLE)
MATCH_COLUMNS = MATCH_KEYS + MATCH_TEXT_COLUMNS

# Maps each field of a reviewed pair, without its "target_" or "staged_" prefix, to a record column.
PAIR_FIELDS = {
    "artist_id": ARTIST,
    "lot": "lot",
    "sale_date": "sale_date",
    "organization": HOUSE,
    "sale_title": SALE_TITLE,
    "title": "title",
    "medium": "medium",
}


def string_fields(names: Iterable[str]) -> list[StructField]:
    """Return nullable string fields with the given names."""
    return [StructField(name, StringType()) for name in names]


def require_columns(columns: Collection[str], schema: StructType) -> None:
    """Raise ``ValueError`` if any column of ``schema`` is missing from ``columns``."""
    if missing := [name for name in schema.names if name not in columns]:
        raise ValueError(f"The table lacks the declared columns {', '.join(missing)}.")


RECORD_SCHEMA = StructType(string_fields(RECORD_COLUMNS))

MESSAGE_SCHEMA = StructType(
    [
        StructField("msg_id", LongType()),
        StructField("msg_key", BinaryType()),
        StructField("msg_value", BinaryType()),
        StructField("msg_partition", LongType()),
        StructField("msg_offset", LongType()),
        StructField("msg_time", TimestampType()),
    ]
)

# A record with the ID and timestamp of its source message.
DELIVERED_RECORD_SCHEMA = StructType(
    [MESSAGE_SCHEMA["msg_id"], MESSAGE_SCHEMA["msg_time"], *RECORD_SCHEMA]
)

QUARANTINE_SCHEMA = StructType([*MESSAGE_SCHEMA, *string_fields(["reason"])])

OFFSET_SCHEMA = StructType(
    [
        StructField("msg_partition", LongType()),
        StructField("next_offset", LongType()),
        StructField("committed_at", TimestampType()),
    ]
)

REVIEW_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("reviewed_at", TimestampType()),
        *string_fields(
            f"{side}_{name}" for side in ("target", "staged") for name in PAIR_FIELDS
        ),
        StructField("same_lot", BooleanType()),
    ]
)
