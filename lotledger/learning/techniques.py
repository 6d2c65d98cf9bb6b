"""Build a technique vocabulary by clustering free-text medium descriptions."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
)

from lotledger.functions.text import is_known, tokenize_words
from lotledger.operators.skew import lookup_join
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset

_NUM_FEATURES = 1 << 11
_PHRASES_PER_TASK = 100_000

# The main technique comes first in a phrase, so the leading words get these weights. All later
# words have weight 1.
_LEADING_WEIGHTS = (8, 3)

# Matches everything after the technique name, as in 'oil on canvas' or 'bronze, painted'.
_END_OF_NAME = r"(?is)(?:[,;(]|\s(?:on|in|with)\s).*"


def build_technique_vocabulary(
    records: DataFrame, num_clusters: int = 48, seed: int = 1
) -> DataFrame:
    """Map each known ``medium`` to a ``technique``, with record counts for both.

    Distinct leading phrases are clustered with k-means on the character trigrams of their words,
    so typos stay close to the correct spelling and trailing notes are ignored. Each cluster is
    labeled with its most frequent phrase. Descriptions with no words get a NULL technique.
    """
    leading_phrase, full_phrase = (
        nullif(array_join(tokenize_words(text), " "), lit(""))
        for text in (regexp_replace("medium", _END_OF_NAME, ""), "medium")
    )
    medium_df = (
        records.filter(is_known("medium"))
        .groupBy("medium")
        .agg(F.count("*").alias("records"))
    )
    medium_df = materialize(
        medium_df.withColumn("phrase", coalesce(leading_phrase, full_phrase, lit("")))
    )
    phrases_df = medium_df.groupBy("phrase").agg(F.sum("records").alias("uses"))
    blank_df = phrases_df.filter("phrase = ''").withColumn("cluster", lit(-1))
    clustered_df = _cluster_phrases(
        phrases_df.filter("phrase != ''"), num_clusters, seed
    ).unionByName(blank_df)

    top_phrase = F.min(struct(-col("uses"), "phrase"))["phrase"]
    labels_df = clustered_df.groupBy("cluster").agg(
        nullif(top_phrase, lit("")).alias("technique"),
        F.sum("uses").alias("technique_records"),
    )
    # The labels are small enough to broadcast: one row per cluster.
    labeled_df = lookup_join(
        medium_df,
        clustered_df.join(broadcast(labels_df), "cluster"),
        ["phrase"],
        "inner",
    )
    return labeled_df.select("medium", "technique", "records", "technique_records")


def _cluster_phrases(phrases_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    count = phrases_df.count()
    if count == 0:
        return phrases_df.withColumn("cluster", lit(0))
    # Initial centroids are sampled per partition, so partitioning must depend only on the phrases.
    partitioned_df = phrases_df.repartition(ceil(count / _PHRASES_PER_TASK), "phrase")
    hashed_df = HashingTF(
        inputCol="triples", outputCol="counts", numFeatures=_NUM_FEATURES
    ).transform(
        partitioned_df.sortWithinPartitions("phrase").withColumn(
            "triples", _weighted_trigrams("phrase")
        )
    )
    normalized_df = Normalizer(inputCol="counts", outputCol="features").transform(
        hashed_df
    )
    features_df = materialize(normalized_df.drop("triples", "counts"))
    # Spark's block solver fails if there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=10, weightCol="uses", solver="row"
    )
    return (
        kmeans.setPredictionCol("cluster")
        .fit(features_df)
        .transform(features_df)
        .drop("features")
    )


def _weighted_trigrams(text_col: str) -> Column:
    def word_trigrams(word: Column, position: Column) -> Column:
        padded = concat(lit("<"), word, lit(">"))
        trigrams = regexp_extract_all(padded, lit("(?=(...))."), 1)
        weight = coalesce(get(lit(list(_LEADING_WEIGHTS)), position), lit(1))
        return flatten(array_repeat(trigrams, weight))

    return flatten(transform(array_distinct(tokenize_words(text_col)), word_trigrams))


def cluster_medium_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored medium descriptions into techniques by unsupervised clustering."""
    return build_technique_vocabulary(Dataset(spark, data_dir).target())
