"""Normalize records for comparison and generate candidate pairs by blocking."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from lotledger.functions.dates import parse_sale_date, real_date
from lotledger.functions.text import (
    fingerprint,
    known_or_null,
    lot_digits,
    all_not_null,
    normalize_integer,
    without_leading_zeros,
    tokenize_words,
)
from lotledger.operators.frames import evaluate_once, ensure_min_partitions
from lotledger.operators.matching import MatchRule, match_join
from lotledger.schema import NULL_PLACEHOLDER, PAIR_FIELDS
from lotledger.sources.tables import store

# Two records form a candidate pair if, for any rule, the three key fields are non-null and equal,
# and for both text fields one side contains all words of the other or both sides are missing.
# Every field may differ or be missing under some rule, but no rule has a wildcard that would pair
# a sparse record with every other record by the same artist.
BLOCKING_RULES = (
    (("artist_id", "lot", "day"), ("organization", "sale_title")),
    (("artist_id", "lot", "work"), ("title", "medium")),
    (("artist_id", "day", "work"), ("title", "sale_title")),
    (("lot", "day", "work"), ("title", "organization")),
    (("artist_id", "work", "medium"), ("organization", "sale_title")),
)
_SAME_BLOCK = MatchRule(
    keys=("block",), texts=("first_text", "second_text"), either_way=True
)

DESCRIBED_TEXTS = ("organization", "sale_title", "title", "medium")

# Annotations that cataloguers add to a title, e.g. 'Red Boat (study)' or 'Red Boat, 1931'.
_TITLE_NOTES = r"\([^()]*\)|, *\d{4}(?!\d)"


def describe_records(records: DataFrame) -> DataFrame:
    """Add the normalized ``description`` struct and its id, materialized to avoid recomputation."""
    description = _build_description(tuple(PAIR_FIELDS.values()))
    normalized = evaluate_once(
        ensure_min_partitions(records), "description", description
    )
    return store(
        normalized.withColumn("description_id", fingerprint("description")), "described"
    )


def describe_reviews(reviews: DataFrame) -> DataFrame:
    """Add normalized ``target`` and ``staged`` description structs to each reviewed pair."""
    reviews = ensure_min_partitions(reviews)
    for side in ("target", "staged"):
        columns = tuple(f"{side}_{field}" for field in PAIR_FIELDS)
        reviews = evaluate_once(reviews, side, _build_description(columns))
    return reviews


def candidate_pairs(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the distinct ``description`` pairs that satisfy at least one blocking rule."""

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.select("description", _explode_blocking_keys()).dropna(subset="block")

    pairs = match_join(
        assign_blocks(target),
        # Prevent a broadcast: Spark's size estimate does not account for the exploded rows.
        assign_blocks(staged).hint("merge"),
        rule=_SAME_BLOCK,
        shrink=lambda df, side: df.distinct(),
    )
    return pairs.selectExpr(
        "target_description AS target", "staged_description AS staged"
    ).distinct()


@cache
def _build_description(columns: tuple[str, ...]) -> Column:
    """Build a struct of normalized numbers, the parsed sale date and lowercased words.

    Missing or unparseable values become NULL. ``columns`` lists the input column for each of the
    ``PAIR_FIELDS``, in the same order.
    """
    column_by_field = dict(zip(PAIR_FIELDS, columns))
    text_fields = {
        name: known_or_null(column_by_field[name]) for name in DESCRIBED_TEXTS
    }
    text_fields["work"] = regexp_replace(text_fields["title"], _TITLE_NOTES, "")
    fields = {
        "artist_id": normalize_integer(column_by_field["artist_id"]),
        "lot": without_leading_zeros(lot_digits(column_by_field["lot"])),
        **{
            name: array_join(tokenize_words(text), " ")
            for name, text in text_fields.items()
        },
    }
    sale_date = coalesce(
        real_date(column_by_field["sale_date"]),
        parse_sale_date(column_by_field["sale_date"]),
    )
    return struct(
        sale_date.alias("day"),
        *(nullif(value, lit("")).alias(name) for name, value in fields.items()),
    )


@cache
def _explode_blocking_keys() -> Column:
    """Generate one row per blocking rule. The row is all NULL if a key field is missing."""

    def build_block(
        rule_index: int, key_fields: tuple[str, ...], text_fields: tuple[str, ...]
    ) -> Column:
        key_columns = [col(f"description.{name}") for name in key_fields]
        text_columns = (
            coalesce(f"description.{name}", lit(NULL_PLACEHOLDER)).alias(alias)
            for name, alias in zip(text_fields, _SAME_BLOCK.texts)
        )
        row = struct(
            xxhash64(lit(rule_index), *key_columns).alias("block"), *text_columns
        )
        return when(all_not_null(*key_columns), row)

    return inline(
        array(*(build_block(index, *rule) for index, rule in enumerate(BLOCKING_RULES)))
    )
