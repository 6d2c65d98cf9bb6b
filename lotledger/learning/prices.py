"""Predict a lot's realized price from its estimate and description."""

import datetime
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, exp, floor, greatest, least, lit, log

from lotledger.learning.tokens import value_token, word_tokens
from lotledger.plans.market import typed_records
from lotledger.schema import HOUSE
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset

TRAIN_BEFORE = datetime.date(2021, 1, 1)

_NUM_FEATURES = 1 << 16
# Regularization strength: each artist, house or word gets this many pseudo-sales at the estimate.
_PRIOR_SALES = 5.0
# Prices further than this from the estimate (a factor of 7) are likely bad data and are clipped.
_MAX_LOG_RATIO = 2.0


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression on typed records that predicts log(realized price / mid estimate)."""

    ridge: LinearRegressionModel | None

    @classmethod
    def fit(cls, sold_df: DataFrame) -> "PriceModel":
        """Fit the model on typed records with positive estimates and realized prices."""
        log_ratio = log(col("realized_usd") / _mid_estimate())
        label = least(greatest(log_ratio, lit(-_MAX_LOG_RATIO)), lit(_MAX_LOG_RATIO))
        train_df = materialize(
            _with_features(sold_df).select("features", label.alias("label"))
        )
        count = train_df.count()
        if count == 0:
            return cls(None)
        ridge = LinearRegression(
            regParam=_PRIOR_SALES / count, standardization=False, maxIter=25, tol=1e-3
        )
        return cls(ridge.fit(train_df))

    def predict(self, lots_df: DataFrame) -> DataFrame:
        """Add ``predicted_usd`` to typed records, using the mid estimate if no model was fitted."""
        if self.ridge is None:
            return lots_df.withColumn("predicted_usd", _mid_estimate())
        log_ratio = least(
            greatest("prediction", lit(-_MAX_LOG_RATIO)), lit(_MAX_LOG_RATIO)
        )
        return self.ridge.transform(_with_features(lots_df)).select(
            *lots_df.columns, (_mid_estimate() * exp(log_ratio)).alias("predicted_usd")
        )


def _mid_estimate() -> Column:
    return (col("estimate_low_usd") + col("estimate_high_usd")) / 2


def _with_features(lots_df: DataFrame) -> DataFrame:
    spread = log(col("estimate_high_usd") / col("estimate_low_usd"))
    tokens = concat(
        value_token("artist", "artist_id"),
        value_token("category", "category"),
        value_token("level", floor(log(_mid_estimate()))),
        value_token("spread", floor(spread * 10)),
        word_tokens("house", HOUSE),
        word_tokens("medium", "medium"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(lots_df.withColumn("tokens", tokens))


def learn_realized_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on lots sold before 2021 and predict the price of every later lot with an estimate."""
    lots_df = typed_records(Dataset(spark, data_dir).target()).filter(
        "estimate_low_usd BETWEEN 1 AND estimate_high_usd"
    )
    is_train = col("sale_day") < TRAIN_BEFORE
    model = PriceModel.fit(lots_df.filter(is_train & (col("realized_usd") > 0)))
    return model.predict(lots_df.filter(~is_train)).select(
        "artist_id",
        "lot",
        "sale_day",
        "title",
        "estimate_low_usd",
        "estimate_high_usd",
        "realized_usd",
        "predicted_usd",
    )
