"""A matcher trained on human-labelled pairs, and an upsert using it instead of the fixed rule."""

import datetime
from dataclasses import dataclass
from functools import cache
from itertools import batched

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, struct

from lotledger.functions.text import fingerprint
from lotledger.learning.descriptions import (
    DESCRIBED_TEXTS,
    candidate_pairs,
    describe_records,
    describe_reviews,
)
from lotledger.operators.skew import lookup_join
from lotledger.operators.survivorship import record_rank
from lotledger.operators.upsert import merge_best_records
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset

TRAIN_BEFORE = datetime.datetime(2024, 12, 1, tzinfo=datetime.UTC)
MATCH_THRESHOLD = 0.5

# Works are resold and titles repeat, so these conditions rule out a match regardless of similarity.
_IS_DIFFERENT_LOT = (
    "target.lot != staged.lot OR abs(datediff(target.day, staged.day)) > 31"
)


@dataclass(frozen=True)
class PairMatcher:
    """Logistic regression over the per-field similarity features of a record pair.

    ``weights`` holds each feature's log-odds weights for agreement and disagreement. A feature
    that is NULL because of a missing value contributes nothing.
    """

    weights: tuple[tuple[float, float], ...] = ()
    intercept: float = 0.0

    @classmethod
    def fit(cls, reviews: DataFrame) -> "PairMatcher":
        """Fit the model on the reviewed pairs that have a label."""
        features = [
            coalesce(value, lit(0))
            for similarity in _similarity_features()
            for value in (similarity, 1 - similarity)
        ]
        labelled = describe_reviews(reviews.dropna(subset="same_lot")).select(
            array_to_vector(array(*features)).alias("features"),
            col("same_lot").cast("double").alias("label"),
        )
        # Each iteration runs a task per partition; features need far fewer partitions than text.
        training_data = materialize(labelled.hint("rebalance"))
        if training_data.isEmpty():
            return cls()
        estimator = LogisticRegression(
            family="binomial", regParam=0.005, maxIter=30, tol=1e-4
        )
        model = estimator.fit(training_data)
        return cls(
            tuple(batched(model.coefficients.toArray().tolist(), 2)), model.intercept
        )

    def probability(self) -> Column:
        """Compute ``match_probability`` from the ``target`` and ``staged`` description structs.

        An untrained model scores pairs with equal artist, lot and day as 1, and all others as 0.
        """
        if not self.weights:
            same_key = " AND ".join(
                f"target.{n} = staged.{n}" for n in ("artist_id", "lot", "day")
            )
            return F.expr(f"if({same_key}, 1d, 0d) AS match_probability")
        log_odds = self.intercept + sum(
            coalesce(
                disagree_weight + similarity * (agree_weight - disagree_weight),
                lit(0.0),
            )
            for similarity, (agree_weight, disagree_weight) in zip(
                _similarity_features(), self.weights
            )
        )
        return (1 / (1 + exp(-log_odds))).alias("match_probability")

    def judge(self, reviews: DataFrame) -> DataFrame:
        """Add ``match_probability`` to pairs that follow the reviews schema."""
        return describe_reviews(reviews).select(*reviews.columns, self.probability())


def upsert_by_matcher(
    target: DataFrame, staged: DataFrame, matcher: PairMatcher
) -> DataFrame:
    """Merge each target row with its best staged match, and insert distinct unmatched rows.

    The target row keeps its id, lot and date; other fields follow source priority. Records with
    different lot numbers, or with sale dates more than a month apart, are never merged.
    """
    target = describe_records(target)
    staged = describe_records(staged)
    candidates = candidate_pairs(target, staged).filter(
        f"({_IS_DIFFERENT_LOT}) IS NOT TRUE"
    )
    scores = candidates.select(
        fingerprint("target").alias("target_id"),
        fingerprint("staged").alias("description_id"),
        matcher.probability(),
    )
    target = target.drop("description")
    staged = staged.drop("description")
    matches = materialize(scores).filter(col("match_probability") >= MATCH_THRESHOLD)
    best_staged = staged.groupBy("description_id").agg(
        F.min(record_rank()).alias("best")
    )
    top_match = F.min(struct(-col("match_probability"), "best"))["best"]
    best_matches = (
        lookup_join(matches, best_staged, ["description_id"], "inner")
        .groupBy(col("target_id").alias("description_id"))
        .agg(top_match.alias("best"))
    )
    matched_ids = matches.select("description_id").distinct()
    new_rows = lookup_join(staged, matched_ids, ["description_id"], "left_anti").drop(
        "description_id"
    )
    return merge_best_records(target, best_matches, new_rows.distinct())


@cache
def _similarity_features() -> list[Column]:
    """Build pairwise similarity features in [0, 1]. A feature is NULL if an input is missing."""
    feature_exprs = [
        "target.artist_id = staged.artist_id",
        "target.lot = staged.lot",
        "target.day = staged.day",
        "abs(datediff(target.day, staged.day)) <= 7",
        "levenshtein(target.work, staged.work, 2) >= 0",
        "substring_index(target.medium, ' ', 1) = substring_index(staged.medium, ' ', 1)",
    ]
    for name in DESCRIBED_TEXTS:
        target_words, staged_words = (
            f"array_distinct(split({side}.{name}, ' '))"
            for side in ("target", "staged")
        )
        feature_exprs.append(
            f"array_size(array_intersect({target_words}, {staged_words})) / least(size({target_words}), size({staged_words}))"
        )
    return [F.expr(f"double({expr})") for expr in feature_exprs]


def learn_pair_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pairs labelled before December 2024 and score all other pairs."""
    reviews = Dataset(spark, data_dir).reviews()
    is_training_row = col("same_lot").isNotNull() & (col("reviewed_at") < TRAIN_BEFORE)
    scored = PairMatcher.fit(reviews.filter(is_training_row)).judge(
        reviews.filter(~is_training_row)
    )
    predicted_same = (col("match_probability") >= MATCH_THRESHOLD).alias(
        "predicted_same"
    )
    return scored.select("review_id", "same_lot", "match_probability", predicted_same)


def upsert_learned_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the record table using the trained matcher, and return the table.

    Unlike the fixed rule, this can match records whose id, lot number or date is missing or wrong.
    """
    dataset = Dataset(spark, data_dir)
    matcher = PairMatcher.fit(dataset.reviews())
    target = dataset.working_table()
    target.rewrite(
        lambda existing: upsert_by_matcher(existing, dataset.staging(), matcher)
    )
    return target.read()
