"""Upsert repeated scrapes, keeping one row per lot no matter how often it is merged."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    lit,
    row_number,
    unix_micros,
    when,
)

from lotledger.functions.text import all_known, any_of, word_set
from lotledger.operators.frames import union_all
from lotledger.operators.matching import (
    STRICT_RULE,
    MatchRule,
    match_join,
    find_unmatched_staged,
)
from lotledger.operators.survivorship import (
    record_order,
    record_rank,
    apply_survivorship_rules,
)
from lotledger.operators.upsert import find_best_matches, join_best_records
from lotledger.schema import MATCH_KEYS, MATCH_TEXT_COLUMNS
from lotledger.session import materialize


def get_latest_scrapes(scrapes: DataFrame) -> DataFrame:
    """Deduplicate to one record per listing, ranked by source preference and then by recency.

    Two records belong to the same listing if they match in both directions.
    """
    listing_window = Window.partitionBy(
        *MATCH_KEYS, "work", *map(_word_set_key, MATCH_TEXT_COLUMNS)
    )
    row_num = row_number().over(
        listing_window.orderBy(*record_order(*_recency_sort_key()))
    )
    # Spark also applies this limit before the shuffle, so heavily duplicated listings cause no skew.
    deduplicated = (
        _with_work_key(scrapes).withColumn("place", row_num).filter("place = 1")
    )
    return deduplicated.select(scrapes.columns)


def upsert_latest(
    target: DataFrame, latest: DataFrame, rule: MatchRule = STRICT_RULE
) -> DataFrame:
    """Merge each target row with its best match from :func:`get_latest_scrapes`.

    A new lot is inserted once, using its most complete name variant. Auction house and sale names
    are never replaced by shorter ones, so every scrape still matches and a rerun inserts no rows.
    """
    work_rule = replace(rule, keys=(*rule.keys, "work"))
    match_cols = [*work_rule.keys, *rule.texts]
    target = _with_work_key(target)
    latest = _with_work_key(latest)
    unmatched = materialize(
        find_unmatched_staged(target, latest.select(match_cols), work_rule)
    )
    text_differs = any_of(
        col(f"target_{name}") != col(f"staged_{name}") for name in rule.texts
    )
    subsumed = match_join(unmatched, unmatched, rule=work_rule).filter(text_differs)
    new_lots = unmatched.subtract(
        subsumed.select(*(f"staged_{name}" for name in match_cols))
    )

    lots = union_all([target.withColumn("in_target", lit(True)), materialize(new_lots)])
    best_matches = find_best_matches(
        lots, latest, record_rank(*_recency_sort_key()), work_rule
    )
    name_overrides = {f"staged_{name}": col(f"target_{name}") for name in rule.texts}
    return apply_survivorship_rules(
        join_best_records(lots, best_matches, work_rule).withColumns(name_overrides)
    )


def _recency_sort_key() -> tuple[Column, Column]:
    msg_time_micros = coalesce(unix_micros("msg_time"), lit(-(2**63)))
    return bitwise_not(msg_time_micros), bitwise_not("msg_id")


def _word_set_key(text: str) -> Column:
    return array_join(word_set(text), " ")


def _with_work_key(records: DataFrame) -> DataFrame:
    """Add a ``work`` key that distinguishes artworks by title when a match key is a placeholder."""
    title_key = _word_set_key("title")
    return records.withColumn(
        "work", when(all_known(*MATCH_KEYS), "").otherwise(title_key)
    )
