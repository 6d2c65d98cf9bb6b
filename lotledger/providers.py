"""Per-provider field mappings for auction records. To support a new provider, add an entry."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import LongType, StructField, StructType

from lotledger.schema import string_fields


@dataclass(frozen=True)
class Provider:
    """A scraped site. ``fields`` maps record columns to the site's own field names."""

    name: str
    fields: Mapping[str, str]
    relabel_prices: bool = False

    @property
    def mandatory_fields(self) -> tuple[str, ...]:
        """The fields required in every message from this provider. Their values may be null."""
        return ("record_source", *self.fields.values())

    @property
    def dump_table(self) -> str:
        """The table name of the provider's bulk dump."""
        return f"{self.name}_lots"

    @property
    def dump_schema(self) -> StructType:
        """The declared schema of the provider's bulk dump."""
        return StructType(
            [StructField("scrape_id", LongType()), *string_fields(self.fields.values())]
        )


# Mappings from record column to payload field for each provider.
MUTUALART = Provider(
    name="mutualart",
    fields={
        "artfacts_artist_id": "artfacts_artist_id",
        "source_artist_id": "mutualart_artist_id",
        "artfacts_artist_name": "artist_name",
        "title": "artwork_title",
        "artwork_created_date": "artwork_date_created",
        "medium": "artwork_medium",
        "dimension": "artwork_size",
        "edition": "artwork_edition",
        "estimate_price": "estimate_price",
        "realized_price": "realized_price",
        "lot": "lot",
        "auction_sale_organization": "auction_venue",
        "sale_date": "sale_date",
        "auction_sale_title": "auction_sale",
    },
    relabel_prices=True,
)

ARTSY = Provider(
    name="artsy",
    fields={
        "artfacts_artist_id": "artfacts_artist_id",
        "source_artist_id": "artsy_artist_id",
        "artfacts_artist_name": "artfacts_artist_name",
        "title": "title",
        "artwork_created_date": "created_year",
        "medium": "medium",
        "dimension": "dimension",
        "estimate_price": "estimate_price",
        "realized_price": "realized_price",
        "lot": "lot_number",
        "auction_sale_organization": "organization",
        "sale_date": "sale_date",
        "auction_sale_title": "sale_title",
        "location": "location",
    },
)

PROVIDERS = (MUTUALART, ARTSY)
PROVIDER_NAMES = tuple(provider.name for provider in PROVIDERS)
PAYLOAD_FIELDS = tuple(
    sorted({field for p in PROVIDERS for field in p.mandatory_fields})
)

# Target records from this provider are not overwritten by matching records.
PREFERRED_SOURCE = ARTSY.name
