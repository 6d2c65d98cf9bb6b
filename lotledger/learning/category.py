"""Impute the category, which ingestion leaves empty, from curator-labelled records."""

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    get,
    lit,
    log,
    log1p,
    posexplode,
    struct,
    transform,
    xxhash64,
)

from lotledger.functions.dates import real_date
from lotledger.functions.text import fingerprint, is_known, tokenize_words
from lotledger.learning.tokens import value_token, word_tokens
from lotledger.operators.skew import grid_salted_join, lookup_join
from lotledger.schema import MATCH_KEYS
from lotledger.session import materialize
from lotledger.settings import MAX_LISTED_KEYS, setting
from lotledger.sources.dataset import Dataset
from lotledger.sources.tables import store

TRAIN_BEFORE = datetime.date(2021, 1, 1)

_SMOOTHING = 0.05


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes classifier over medium tokens, dimension count and presence of an edition.

    The model is stored as two DataFrames, so it scales to any number of categories and tokens.
    ``sightings`` holds token counts per category, and ``categories`` holds each category's total
    example and token counts.
    """

    sightings: DataFrame
    categories: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> "CategoryModel":
        """Fit the model on records with a known category, in a single aggregation pass."""
        counts = materialize(
            labelled.select("category", posexplode(_tokens()).alias("place", "token"))
            .groupBy("category", "token")
            .agg(
                count("*").alias("seen"), count_if(col("place") == 0).alias("examples")
            )
            .withColumn("category_id", xxhash64("category"))
        )
        categories = counts.groupBy("category_id", "category").agg(
            F.sum("examples").alias("examples"), F.sum("seen").alias("all_seen")
        )
        return cls(counts.select("token", "category_id", "seen"), categories)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add a ``predicted_category`` column, which is NULL if the training set was empty."""
        model_size, vocab_size = self.sightings.agg(
            count("*"), count_distinct("token")
        ).first()
        can_broadcast = model_size <= setting(records.sparkSession, MAX_LISTED_KEYS)

        def join_model_table(
            df: DataFrame, model_table: DataFrame, join_key: str
        ) -> DataFrame:
            if can_broadcast:
                return df.join(broadcast(model_table), join_key)
            return grid_salted_join(materialize(df), model_table, [join_key])

        tokenized = records.withColumn("tokens", _tokens())
        tokenized = store(
            tokenized.withColumn("description", fingerprint("tokens")), "described"
        )
        distinct_features = tokenized.select("description", "tokens").distinct()
        exploded_tokens = distinct_features.selectExpr(
            "description", "size(tokens) AS n", "explode(tokens) AS token"
        )
        # Sum the logarithms as decimals so that row order cannot affect tie-breaking.
        token_score = F.sum(log1p(col("seen") / _SMOOTHING).cast("decimal(8, 6)"))
        category_scores = (
            join_model_table(exploded_tokens, self.sightings, "token")
            .groupBy("description", "n", "category_id")
            .agg(token_score.alias("evidence"))
        )
        log_normalizer = log(col("all_seen") + _SMOOTHING * vocab_size)
        cost = col("n") * log_normalizer - log("examples") - col("evidence")
        best_categories = (
            join_model_table(category_scores, self.categories, "category_id")
            .groupBy("description")
            .agg(
                F.min(struct(cost, "category"))["category"].alias("predicted_category")
            )
        )
        predictions = lookup_join(
            tokenized.drop("tokens"), best_categories, ["description"]
        )
        return predictions.select(*records.columns, "predicted_category")


def _tokens() -> Column:
    tokens = concat(
        # This constant token ensures that every category is scored for every record.
        value_token("record", lit(True)),
        word_tokens("medium", "medium"),
        value_token("technique", get(tokenize_words("medium"), 0)),
        value_token("edition", is_known("edition")),
        value_token("depth", col("dimension").rlike(r"[xX×] *+[\d.,]++ *+[xX×] *+\d")),
    )
    return transform(tokens, lambda token: xxhash64(token))


def learn_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on curated records sold before 2021 and predict a category for all other records."""
    records = Dataset(spark, data_dir).target()
    is_training_row = is_known("category") & (real_date("sale_date") < TRAIN_BEFORE)
    model = CategoryModel.fit(records.filter(is_training_row))
    return model.predict(records.filter(~is_training_row.eqNullSafe(True))).select(
        *MATCH_KEYS, "title", "medium", "category", "predicted_category"
    )
