"""Survivorship rules that decide which values to keep when records of the same lot are merged."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, struct, when

from lotledger.providers import PREFERRED_SOURCE
from lotledger.schema import MATCH_KEYS, RECORD_COLUMNS

KEPT = "kept"
MERGED = "merged"
INSERTED = "inserted"

# A merge never updates these columns of a target record.
_TARGET_WINS_COLUMNS = (*MATCH_KEYS, "category")
# These keep the first non-NULL value, regardless of source.
_FIRST_SEEN_COLUMNS = ("edition",)
# These identify a record's provider, so they are never mixed across providers.
_PROVENANCE_COLUMNS = ("record_source", "source_artist_id")


@cache
def merged_value(name: str) -> Column:
    """Return the value of a record column after merging a matched pair.

    A target record from the preferred source keeps its values and only has its NULLs filled.
    Any other target record is overwritten with the staged values, including NULLs.
    """
    target = f"target_{name}"
    staged = f"staged_{name}"
    coalesced = f"coalesce({target}, {staged})"
    if name in _TARGET_WINS_COLUMNS:
        return col(target)
    if name in _FIRST_SEEN_COLUMNS:
        return expr(coalesced)
    preferred_value = target if name in _PROVENANCE_COLUMNS else coalesced
    return expr(
        f"if(target_record_source = '{PREFERRED_SOURCE}', {preferred_value}, {staged})"
    )


def merge_action() -> Column:
    """Classify each row of an outer match join as kept, merged or inserted."""
    return (
        when(col("in_staged").isNull(), KEPT)
        .when(col("in_target").isNull(), INSERTED)
        .otherwise(MERGED)
        .alias("merge_action")
    )


def apply_survivorship_rules(joined: DataFrame) -> DataFrame:
    """Return the ``merge_action`` and surviving record for each row of a match join."""
    return joined.select(merge_action(), *_surviving_columns())


def record_rank(*tie_breakers: Column) -> Column:
    """Build a struct that sorts the best record first. Unpack it with :func:`unpack_record_rank`.

    Orders by preferred source, then the ``tie_breakers``, then each record column by code point
    with NULLs last, so ``min`` picks the same record regardless of row order.
    """
    sort_fields = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in RECORD_COLUMNS
    )
    return struct(
        _is_non_preferred_source().alias("other_source"),
        *tie_breakers,
        expr(f"struct({sort_fields}) AS record"),
    )


def record_order(*tie_breakers: Column) -> list[Column]:
    """Return the :func:`record_rank` ordering as sort columns, which avoids copying the record."""
    return [
        _is_non_preferred_source(),
        *tie_breakers,
        *map(asc_nulls_last, RECORD_COLUMNS),
    ]


def unpack_record_rank(rank_col: str, prefix: str = "") -> list[Column]:
    """Extract the record columns from the :func:`record_rank` struct in ``rank_col``."""
    return [
        expr(f"{rank_col}.record.{name} AS {prefix}{name}") for name in RECORD_COLUMNS
    ]


def _is_non_preferred_source() -> Column:
    return expr(f"record_source IS DISTINCT FROM '{PREFERRED_SOURCE}'")


@cache
def _surviving_columns() -> list[Column]:
    is_target_only = col("in_staged").isNull()
    is_staged_only = col("in_target").isNull()
    return [
        when(is_target_only, col(f"target_{name}"))
        .when(is_staged_only, col(f"staged_{name}"))
        .otherwise(merged_value(name))
        .alias(name)
        for name in RECORD_COLUMNS
    ]
