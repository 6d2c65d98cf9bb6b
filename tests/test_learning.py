"""Evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lotledger.learning import category, descriptions, matcher, prices, techniques
from lotledger.plans import market_sql
from lotledger.plans.record_sql import (
    MATCH_KEYS_SQL,
    TARGET,
    all_present,
    parse_iso_date,
)
from lotledger.schema import HOUSE, SALE_TITLE
from lotledger.session import materialize
from lotledger.settings import MAX_LISTED_KEYS, settings
from lotledger.sources.dataset import REVIEWS, Dataset
from tests.support import to_multiset, frame, record, run_sql, write_tables

EXCLUDED_CATEGORY_EXAMPLES = f"""
SELECT {MATCH_KEYS_SQL}, title, medium, category FROM {TARGET}
WHERE ({all_present("category")} AND ({parse_iso_date("sale_date")}) < DATE '2021-01-01') IS NOT TRUE"""

EXCLUDED_MATCH_EXAMPLES = """
SELECT review_id, same_lot FROM match_reviews
WHERE same_lot IS NULL OR reviewed_at >= '2024-12-01'"""

LOTS_TO_VALUE = f"""
SELECT artist_id, lot, sale_day, title, estimate_low_usd, estimate_high_usd, realized_usd
FROM ({market_sql.TYPED_RECORDS})
WHERE sale_day >= '2021-01-01' AND estimate_low_usd BETWEEN 1 AND estimate_high_usd"""


def test_predicts_category_for_all_held_out_records(spark, data_dir):
    predictions = category.learn_category(spark, data_dir).toArrow()
    assert to_multiset(predictions.select(range(6))) == to_multiset(
        run_sql(EXCLUDED_CATEGORY_EXAMPLES, data_dir)
    )
    assert not {None, "null", ""} & set(predictions["predicted_category"].to_pylist())


def test_category_model_meets_accuracy_threshold(spark, sample_dir):
    predictions = (
        category.learn_category(spark, sample_dir)
        .filter("category != 'null'")
        .collect()
    )
    assert mean(row.category == row.predicted_category for row in predictions) >= 0.85


@pytest.mark.parametrize("categories", [[], ["print"]])
def test_category_model_handles_zero_or_one_training_row(spark, categories):
    model = category.CategoryModel.fit(
        frame(spark, [record(category=c) for c in categories])
    )
    predicted = (
        model.predict(frame(spark, [dict.fromkeys(record())]))
        .first()
        .predicted_category
    )
    assert [predicted] == (categories or [None])


@pytest.mark.parametrize("max_listed", ["100000", "100"])
def test_category_model_learns_high_cardinality_labels(spark, max_listed):
    train_df = frame(
        spark, [record(category=f"c{n}", medium=f"m{n} on paper") for n in range(300)]
    )
    with settings(spark, {MAX_LISTED_KEYS: max_listed}):
        predictions = category.CategoryModel.fit(train_df).predict(train_df).collect()
    assert [row.predicted_category == row.category for row in predictions] == [
        True
    ] * 300


def test_predicts_match_probability_for_all_held_out_pairs(spark, data_dir):
    predictions = matcher.learn_pair_matcher(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        run_sql(EXCLUDED_MATCH_EXAMPLES, data_dir)
    )
    assert all(
        0 <= probability <= 1 and is_match == (probability >= 0.5)
        for *_, probability, is_match in predictions
    )


def test_matcher_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = matcher.learn_pair_matcher(spark, sample_dir).collect()
    assert (
        mean(
            r.same_lot == r.predicted_same
            for r in predictions
            if r.same_lot is not None
        )
        >= 0.93
    )

    reviews = pq.read_table(f"{sample_dir}/{REVIEWS}.parquet").to_pylist()
    for review in reviews:
        if review["reviewed_at"] >= matcher.TRAIN_BEFORE:
            review["same_lot"] = not review["same_lot"]
    flipped_df = matcher.learn_pair_matcher(
        spark, write_tables(tmp_path, match_reviews=reviews)
    )
    assert to_multiset(flipped_df.drop("same_lot")) == to_multiset(
        (row[0], *row[2:]) for row in predictions
    )


def test_candidate_pairs_meet_recall_threshold(spark, sample_dir):
    positives_df = Dataset(spark, sample_dir).reviews().filter("same_lot")
    pairs_df = materialize(
        descriptions.describe_reviews(positives_df)
        .select("target", "staged")
        .distinct()
    )
    candidates_df = descriptions.candidate_pairs(
        pairs_df.selectExpr("target AS description"),
        pairs_df.selectExpr("staged AS description"),
    )
    assert (
        len(to_multiset(pairs_df) & to_multiset(candidates_df))
        >= 0.95 * pairs_df.count()
    )


def test_sparse_record_is_not_paired_on_match_key_alone(spark):
    complete_records = [
        record(title=f"Work {n}", medium="oil", **{HOUSE: f"House {n}"})
        for n in range(50)
    ]
    sparse_record = record(**{HOUSE: None, SALE_TITLE: "null"})
    descriptions_df = descriptions.describe_records(
        frame(spark, [*complete_records, sparse_record])
    )
    assert (
        descriptions.candidate_pairs(descriptions_df, descriptions_df)
        .filter("target != staged")
        .isEmpty()
    )


@pytest.mark.parametrize("verdicts", ["false", "same_lot", "NOT same_lot"])
def test_matcher_handles_empty_or_single_class_training_data(spark, odd_dir, verdicts):
    reviews_df = Dataset(spark, odd_dir).reviews()
    predictions = (
        matcher.PairMatcher.fit(reviews_df.filter(verdicts)).judge(reviews_df).collect()
    )
    assert all(0 <= row.match_probability <= 1 for row in predictions)


def test_matcher_upsert_tolerates_bad_keys_and_separates_distinct_artworks(
    spark, sample_dir, any_route
):
    model = matcher.PairMatcher.fit(Dataset(spark, sample_dir).reviews())
    corruptions = [
        {},
        {"artfacts_artist_id": None},
        {"lot": ""},
        {"sale_date": "2021-03-07"},
        {"sale_date": "null"},
        {"title": "Harbour at Dsk 5"},
    ]
    target_rows = [
        record(
            artfacts_artist_id=str(n),
            title=f"Harbour at Dusk {n}",
            medium="oil on canvas",
        )
        for n in range(len(corruptions))
    ]
    staged_rows = [
        row | corruption | {"realized_price": "US$900"}
        for row, corruption in zip(target_rows, corruptions)
    ]
    other_artwork = target_rows[0] | {"title": "Seated Figure", "medium": "bronze"}
    resale = target_rows[0] | {
        "lot": "81",
        "sale_date": "2012-11-20",
        "auction_sale_title": "Sale",
    }
    new_lots = [other_artwork, resale, dict.fromkeys(record())]

    merged_df = matcher.upsert_by_matcher(
        frame(spark, target_rows), frame(spark, staged_rows + new_lots * 2), model
    )

    assert to_multiset(
        merged_df.filter("merge_action = 'inserted'").drop("merge_action")
    ) == to_multiset(new_lots)
    key_columns = ["artfacts_artist_id", "lot", "sale_date"]
    assert to_multiset(
        merged_df.filter("merge_action != 'inserted'").select(
            *key_columns, "realized_price"
        )
    ) == to_multiset(
        (*(row[name] for name in key_columns), "US$900") for row in target_rows
    )


def test_matcher_upsert_does_not_merge_resales_or_lots_sharing_a_title(spark):
    always_match_model = matcher.PairMatcher(weights=((0.0, 0.0),), intercept=9.0)
    target_row = record(title="Untitled", medium="oil on canvas")
    overrides = [
        {"lot": "8"},
        {"sale_date": "2019-06-01"},
        {"lot": "31", "sale_date": "2013-05-02"},
    ]
    new_lots = [target_row | override for override in overrides]
    sold_row = target_row | {"realized_price": "US$900"}
    merged_df = matcher.upsert_by_matcher(
        frame(spark, [target_row]),
        frame(spark, [*new_lots, sold_row | {"lot": ""}]),
        always_match_model,
    )
    assert to_multiset(merged_df.drop("merge_action")) == to_multiset(
        [sold_row, *new_lots]
    )


def test_matcher_upsert_keeps_each_target_row_once(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    preserved_columns = ["artfacts_artist_id", "lot", "sale_date", "category"]
    after = to_multiset(
        matcher.upsert_learned_match(spark, data_dir).select(preserved_columns)
    )
    before = to_multiset(dataset.target().select(preserved_columns))
    assert (
        before
        <= after
        <= before + to_multiset(dataset.staging().distinct().select(preserved_columns))
    )


def test_predicts_finite_price_for_all_held_out_lots(spark, data_dir):
    predictions = prices.learn_realized_price(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in predictions) == to_multiset(
        run_sql(LOTS_TO_VALUE, data_dir)
    )
    assert all(0 < row.predicted_usd < math.inf for row in predictions)
    assert all(row.sale_day >= date(2021, 1, 1) for row in predictions)


def test_price_model_outperforms_estimate_midpoint_baseline(spark, sample_dir):
    sold_lots = (
        prices.learn_realized_price(spark, sample_dir)
        .filter("realized_usd > 0")
        .collect()
    )

    def mean_absolute_log_error(predict) -> float:
        return mean(abs(math.log(predict(row) / row.realized_usd)) for row in sold_lots)

    baseline_error = mean_absolute_log_error(
        lambda row: (row.estimate_low_usd + row.estimate_high_usd) / 2
    )
    assert mean_absolute_log_error(lambda row: row.predicted_usd) < 0.8 * baseline_error


def test_price_model_trains_on_single_past_sale(spark, tmp_path):
    lot = record(estimate_price="US$100 - US$300")
    past_sale = lot | {"sale_date": "2019-01-01", "realized_price": "US$400"}
    input_dir = write_tables(tmp_path, merged_auction_record=[past_sale, lot])
    assert prices.learn_realized_price(
        spark, input_dir
    ).first().predicted_usd == pytest.approx(400)


def test_techniques_do_not_depend_on_partitioning_or_notes(spark, sample_dir):
    edge_cases_df = frame(
        spark, [(text,) for text in (" ", "?", "oil, signed", "(oil)")], "medium string"
    )
    records_df = (
        Dataset(spark, sample_dir).target().select("medium").union(edge_cases_df)
    )
    vocabularies = []
    for num_partitions in ("3", "11"):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with settings(spark, conf):
            vocabularies.append(
                to_multiset(techniques.build_technique_vocabulary(records_df))
            )
    assert vocabularies[0] == vocabularies[1]
    technique_by_medium = {medium: name for medium, name, *_ in vocabularies[0]}
    assert [technique_by_medium[row.medium] for row in edge_cases_df.collect()] == [
        None,
        None,
        "oil",
        "oil",
    ]


def test_each_known_medium_maps_to_one_technique(spark, data_dir):
    actual = techniques.cluster_medium_texts(spark, data_dir).collect()
    medium_counts_sql = f"SELECT medium, count(*) FROM {TARGET} WHERE {all_present('medium')} GROUP BY medium"
    assert to_multiset((row.medium, row.records) for row in actual) == to_multiset(
        run_sql(medium_counts_sql, data_dir)
    )
    totals = Counter()
    for row in actual:
        totals[row.technique] += row.records
    assert all(row.technique_records == totals[row.technique] for row in actual)


def test_technique_clusters_agree_with_held_out_category_labels(spark, sample_dir):
    records_df = Dataset(spark, sample_dir).target()
    vocabulary_df = techniques.build_technique_vocabulary(records_df.select("medium"))
    labelled_rows = (
        records_df.filter(col("category") != "null")
        .join(vocabulary_df, "medium")
        .collect()
    )
    category_counts = defaultdict(Counter)
    for row in labelled_rows:
        category_counts[row.technique][row.category] += 1
    assert {"oil", "etching", "lithograph", "gouache"} <= set(category_counts)
    assert sum(
        max(counts.values()) for counts in category_counts.values()
    ) >= 0.8 * len(labelled_rows)
