import random
import time

import pytest
from pyspark.sql.functions import expr, lit, struct

from lotledger.operators.matching import (
    RELAXED_RULE,
    STRICT_RULE,
    MatchRule,
    match_join,
    weighted_match_join,
)
from lotledger.operators.upsert import upsert, upsert_best_match
from lotledger.schema import HOUSE, RECORD_COLUMNS, SALE_TITLE
from lotledger.session import materialize
from tests import plain
from tests.odd_tables import generate_fuzz_records
from tests.support import to_multiset, frame, get_physical_plan, record

_rng = random.Random(0)
TARGET = generate_fuzz_records(_rng, 200)
STAGED = generate_fuzz_records(_rng, 100)
NULL_RECORD = dict.fromkeys(RECORD_COLUMNS)


@pytest.mark.parametrize(
    ("how", "rule"),
    [
        ("inner", STRICT_RULE),
        ("left", STRICT_RULE),
        ("full", MatchRule(texts=())),
        ("full", RELAXED_RULE),
        ("left_anti", RELAXED_RULE),
        ("right_anti", STRICT_RULE),
    ],
)
def test_match_join_equals_nested_loop_join(spark, any_route, how, rule):
    pairs = [
        (old, new) for old in TARGET for new in STAGED if plain.is_match(old, new, rule)
    ]
    unmatched_target = [old for old in TARGET if all(old != pair[0] for pair in pairs)]
    unmatched_staged = [new for new in STAGED if all(new != pair[1] for pair in pairs)]
    left_join_rows = pairs + [(old, NULL_RECORD) for old in unmatched_target]
    expected = {
        "inner": pairs,
        "left": left_join_rows,
        "full": left_join_rows + [(NULL_RECORD, new) for new in unmatched_staged],
        "left_anti": [(old,) for old in unmatched_target],
        "right_anti": [(new,) for new in unmatched_staged],
    }
    assert pairs and unmatched_target and unmatched_staged

    joined_df = match_join(frame(spark, TARGET), frame(spark, STAGED), how, rule)

    sides = [side for side in ("target", "staged") if f"in_{side}" in joined_df.columns]
    actual_df = joined_df.select(
        *(struct(*(f"{s}_{n}" for n in RECORD_COLUMNS)) for s in sides)
    )
    assert to_multiset(actual_df.toDF(*sides)) == to_multiset(expected[how])


def test_upsert_equals_sequential_update_delete_insert(spark, any_route):
    merged_df = upsert(frame(spark, TARGET), frame(spark, STAGED))
    assert to_multiset(merged_df.drop("merge_action")) == to_multiset(
        plain.upsert(TARGET, STAGED)
    )


def test_upsert_only_fills_nulls_for_preferred_source_and_overwrites_others(spark):
    target_fields = {
        "source_artist_id": None,
        "title": "Old",
        "medium": None,
        "category": "print",
    }
    staged_row = record(
        source_artist_id="a", title=None, medium="oil", location="Here", edition="1/5"
    )
    target_rows = [
        record(record_source="artsy", **target_fields),
        record(record_source=None, **target_fields),
    ]
    merged_df = upsert(frame(spark, target_rows), frame(spark, [staged_row])).drop(
        "merge_action"
    )
    assert to_multiset(merged_df) == to_multiset(
        [
            target_rows[0] | {"medium": "oil"},
            staged_row | {"category": "print", "edition": "null"},
        ]
    )


def test_best_match_ranks_by_preferred_source_then_smallest_row(spark):
    staged_rows = [
        record(record_source="artsy", title=title) for title in (None, "b", "B")
    ]
    staged_rows += [record(title="A"), record(lot="8"), record(lot="8")]
    merged_df = upsert_best_match(
        frame(spark, [record()] * 2), frame(spark, staged_rows)
    )
    assert to_multiset(merged_df.drop("merge_action")) == to_multiset(
        [staged_rows[2], staged_rows[2], record(lot="8")]
    )


def make_hot_key_df(spark, num_rows: int, **overrides):
    defaults = {
        name: lit(value) for name, value in record(lot="", sale_date="null").items()
    }
    return spark.range(num_rows).withColumns(defaults | overrides).drop("id")


def test_mildly_skewed_key_is_merged_in_single_join(spark):
    target_df = make_hot_key_df(
        spark, 900, **{SALE_TITLE: expr("concat('Sale s', id)")}
    )
    staged_df = make_hot_key_df(
        spark, 600, **{SALE_TITLE: expr("concat('s', id + 700)")}
    )
    merged_df = upsert(materialize(target_df), materialize(staged_df))
    assert get_physical_plan(merged_df).count("SortMergeJoin FullOuter") == 1
    assert "Union" not in get_physical_plan(merged_df)
    action_counts_df = merged_df.groupBy("merge_action").count()
    assert to_multiset(action_counts_df) == to_multiset(
        [("kept", 700), ("merged", 200), ("inserted", 400)]
    )


def test_null_join_keys_are_not_treated_as_hot_keys(spark):
    null_lot = lit(None).cast("string")
    df = make_hot_key_df(
        spark, 60_000, lot=null_lot, **{SALE_TITLE: expr("concat('s', id)")}
    )
    merged_df = upsert(materialize(df), materialize(df))
    assert "Union" not in get_physical_plan(merged_df)
    action_counts_df = merged_df.groupBy("merge_action").count()
    assert to_multiset(action_counts_df) == to_multiset(
        [("kept", 60_000), ("inserted", 60_000)]
    )


def test_hot_key_with_many_sales_avoids_pairwise_comparison(spark):
    # Checking every pair would take 3.6 billion word-match comparisons.
    sale_columns = {
        HOUSE: expr("concat('Galerie h', id div 200)"),
        SALE_TITLE: expr("concat('Art Sale s', id - id div 200 * 200)"),
    }
    df = make_hot_key_df(spark, 60_000, **sale_columns)
    start_time = time.monotonic()
    assert to_multiset(upsert(df, df).groupBy("merge_action").count()) == to_multiset(
        [("merged", 60_000)]
    )
    assert time.monotonic() - start_time < 300


def test_weighted_join_counts_duplicates_without_fanout(spark):
    duplicates_df = make_hot_key_df(spark, 100_000)
    assert to_multiset(
        weighted_match_join(duplicates_df, duplicates_df).select("weight")
    ) == to_multiset([(10**10,)])
