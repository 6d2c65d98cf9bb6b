"""Test approximate aggregations and sampling against exact results."""

import math
from collections import Counter

from pyspark.sql.functions import expr

from lotledger.plans import (
    market,
    market_sql,
    match_audit,
    merge_sql,
    profiling,
    profiling_sql,
)
from tests.support import to_multiset, frame, record, run_sql


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    expected = {
        year: counts
        for year, *counts in to_multiset(
            run_sql(profiling_sql.EXACT_COVERAGE, data_dir)
        )
    }
    actual = profiling.approx_distinct_lots(spark, data_dir).collect()
    assert sorted(row.sale_year for row in actual) == sorted(expected)
    for year, record_count, *approx_counts in actual:
        assert record_count == expected[year][0]
        for approx_count, exact_count in zip(approx_counts, expected[year][1:]):
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    lots_df = spark.range(0, 200_000, 1, 1).selectExpr(
        "string(id div 4) AS artfacts_artist_id",
        "string(id) AS lot",
        "'2021-03-05' AS sale_date",
    )
    baseline_df = profiling.estimate_coverage(lots_df).drop("records")
    assert to_multiset(baseline_df) == to_multiset(
        profiling.estimate_coverage(lots_df.union(lots_df).repartition(5)).drop(
            "records"
        )
    )
    assert all(abs(row.lots / 200_000 - 1) < 0.05 for row in baseline_df.collect())


def assert_within_one_percent_of_rank(actual, sorted_prices: dict):
    assert sorted(row[0] for row in actual) == sorted(sorted_prices)
    for artist, count, *quantiles in actual:
        prices = sorted_prices[artist]
        assert count == len(prices) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((probability - 0.01) * count)
            max_rank = math.ceil((probability + 0.01) * count)
            assert quantile in prices[max(min_rank, 1) - 1 : max_rank]


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    actual = market.approx_price_quantiles(spark, data_dir).collect()
    sorted_prices = to_multiset(run_sql(market_sql.SORTED_PRICES, data_dir))
    assert_within_one_percent_of_rank(actual, dict(list(sorted_prices)))


def test_quantiles_for_artist_with_many_prices(spark):
    records_df = spark.range(300_000).selectExpr(
        "'1' AS artfacts_artist_id",
        "concat('US$', format_number(id, 0)) AS realized_price",
    )
    assert_within_one_percent_of_rank(
        market.estimate_price_percentiles(records_df).collect(), {"1": range(300_000)}
    )


def test_samples_up_to_fifty_distinct_pairs_per_stratum(spark, data_dir):
    sample = match_audit.sample_matches_for_review(spark, data_dir).toArrow()
    matches = run_sql(merge_sql.MATCHING_PAIRS, data_dir)
    distinct_pairs = set(to_multiset(matches))
    assert to_multiset(sample.select(matches.column_names)) <= to_multiset(
        distinct_pairs
    )
    stratum_sizes = Counter(pair[3:5] for pair in distinct_pairs)
    expected = [
        (*stratum, n + 1, size)
        for stratum, size in stratum_sizes.items()
        for n in range(min(size, 50))
    ]
    assert to_multiset(sample.select(range(4))) == to_multiset(expected)


def test_sample_is_uniform_and_ignores_row_order_and_duplicates(spark):
    records = [record(lot=str(number)) for number in range(2000)]

    def draw_sample(rows, seed=0):
        rows = frame(spark, rows)
        return match_audit.sample_pairs(rows, rows, per_stratum=400, seed=seed)

    sample_df = draw_sample(records)
    assert (
        to_multiset(sample_df)
        == to_multiset(draw_sample(records[::-1] + records[:500]))
        != to_multiset(draw_sample(records, seed=1))
    )
    quartile_counts = sample_df.groupBy(expr("int(lot) div 500")).count().collect()
    assert all(70 < row["count"] < 130 for row in quartile_counts)
