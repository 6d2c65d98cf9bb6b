import random

import pytest
from pyspark.sql.functions import col, floor, greatest, lit, spark_partition_id

from lotledger.operators import skew
from lotledger.session import materialize
from lotledger.settings import (
    MAX_LISTED_KEYS,
    MAX_PAIRS_PER_KEY,
    MAX_ROWS_PER_KEY,
    settings,
)
from tests.support import to_multiset, frame

LOW_LIMITS = {MAX_ROWS_PER_KEY: "20", MAX_PAIRS_PER_KEY: "50"}


def make_skewed_df(spark, name: str, num_rows: int):
    rng = random.Random(name)
    keys = ["hot"] * 8 + ["warm"] * 4 + [None] * 4 + [*"abcdefgh", name]
    rows = [(rng.choice(keys), rng.randrange(20)) for _ in range(num_rows)]
    return frame(spark, rows, f"key string, {name} int")


def make_hot_key_df(spark, num_rows: int):
    # Materialize so that constant folding cannot remove the literal key from the join.
    return materialize(spark.range(num_rows).select(lit("hot").alias("key"), "id"))


def get_max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("max_listed", ["1000", "2"])
def test_grid_salted_and_lookup_joins_match_plain_joins(spark, max_listed):
    left_df = make_skewed_df(spark, "left", 300)
    right_df = make_skewed_df(spark, "right", 100)
    lookup_df = right_df.filter("key IS DISTINCT FROM 'warm'").groupBy("key").count()
    with settings(spark, LOW_LIMITS | {MAX_LISTED_KEYS: max_listed}):
        assert to_multiset(
            skew.grid_salted_join(left_df, right_df, ["key"])
        ) == to_multiset(left_df.join(right_df, "key"))
        for how in ("inner", "left", "left_semi", "left_anti"):
            assert to_multiset(
                skew.lookup_join(left_df, lookup_df, ["key"], how)
            ) == to_multiset(left_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "full"])
def test_salted_join_matches_plain_join(spark, how):
    left_df = make_skewed_df(spark, "left", 300)
    right_df = make_skewed_df(spark, "right", 100)
    condition = col("left") == col("right") + 5
    with settings(spark, {MAX_PAIRS_PER_KEY: "200"}):
        hot_keys = skew.find_hot_keys(["key"], left_df, right_df)
    expected_df = left_df.join(
        right_df, (left_df.key == right_df.key) & condition, how
    ).drop(right_df.key)
    assert to_multiset(
        skew.salted_join(left_df, right_df, hot_keys, condition, how)
    ) == to_multiset(expected_df)


def test_skew_is_mild_only_with_few_rows_and_grid_cells(spark):
    df = make_hot_key_df(spark, 1000)

    def is_mild_skew(max_rows: int, max_pairs: int) -> bool:
        with settings(
            spark, {MAX_ROWS_PER_KEY: str(max_rows), MAX_PAIRS_PER_KEY: str(max_pairs)}
        ):
            return skew.find_hot_keys(["key"], df, df).mild

    assert is_mild_skew(2000, 500_000)
    assert not is_mild_skew(1999, 500_000)
    assert not is_mild_skew(2000, 1)


def test_hot_keys_are_detected_by_row_count_or_pair_count(spark):
    def make_keys_df(**counts):
        return frame(
            spark, [(key,) for key, n in counts.items() for _ in range(n)], "key string"
        )

    left_df = make_keys_df(tall=21, square=8, small=7)
    right_df = make_keys_df(square=7, small=7)
    with settings(spark, LOW_LIMITS):
        assert skew.find_hot_keys(["key"], right_df) is None
        non_skewed_df, skewed_df = skew.find_hot_keys(["key"], left_df, right_df).split(
            left_df
        )
    assert to_multiset(non_skewed_df) == {("small",): 7}
    assert to_multiset(skewed_df) == {("tall",): 21, ("square",): 8}


def test_broadcast_hot_key_list_is_bounded(spark):
    df = spark.range(3000).select(greatest(floor(col("id") / 30), lit(40)).alias("key"))
    with settings(spark, LOW_LIMITS | {MAX_LISTED_KEYS: "5"}):
        hot_keys = skew.find_hot_keys(["key"], df)
    assert not hot_keys.complete
    assert hot_keys.listed.count() == 1
    assert [split_df.count() for split_df in hot_keys.split(df)] == [0, 3000]


def test_grid_salted_join_distributes_hot_key_across_partitions(spark):
    df = make_hot_key_df(spark, 1500)
    joined_df = skew.grid_salted_join(
        df.toDF("key", "left"), df.toDF("key", "right"), ["key"]
    )
    assert get_max_partition_share(joined_df) < 0.4


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    df = make_hot_key_df(spark, 2_000_000)
    lookup_df = frame(spark, [("hot", 1)], "key string, value int")
    assert get_max_partition_share(skew.lookup_join(df, lookup_df, ["key"])) < 0.4


def test_replicate_rows_distributes_copies_across_partitions(spark):
    counts = {"one": 1, "exact": 20, "many": 4001}
    with settings(spark, LOW_LIMITS):
        replicated_df = skew.replicate_rows(
            frame(spark, counts.items(), "name string, n bigint"), "n"
        )
    assert to_multiset(replicated_df) == {
        (name,): count for name, count in counts.items()
    }
    assert get_max_partition_share(replicated_df) < 0.4
