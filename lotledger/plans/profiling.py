"""Completeness, cardinality and key skew profiles for the record table and the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    substring_index,
    trim,
    try_divide,
    when,
    xxhash64,
)

from lotledger.functions.dates import real_date
from lotledger.functions.text import all_known, decode_utf8
from lotledger.operators.frames import count_copies
from lotledger.schema import ARTIST, MATCH_KEYS, NULL_PLACEHOLDER
from lotledger.sources.dataset import Dataset

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and take 8 kB.
_SKETCH_BITS = 14


def compute_row_share(
    df: DataFrame, condition: Column, scale: float = 1.0
) -> DataFrame:
    """Return one row with the total count, the count meeting ``condition`` and its scaled share."""
    counts = df.agg(count("*").alias("total"), count_if(condition).alias("hits"))
    return counts.withColumn("share", try_divide(col("hits") * float(scale), "total"))


def profile_missing_values(records: DataFrame) -> DataFrame:
    """Count NULL, 'null', blank and present values per source and column."""
    value = col("value")
    state = (
        when(value.isNull(), "sql_nulls")
        .when(value == NULL_PLACEHOLDER, "null_texts")
        .when(trim(value) == "", "blanks")
        .otherwise("present")
    )
    return (
        count_copies(records.unpivot("record_source", None, "column_name", "value"))
        .groupBy("record_source", "column_name")
        .agg(
            *(
                F.sum(when(state == name, col("copies")).otherwise(0)).alias(name)
                for name in ("sql_nulls", "null_texts", "blanks", "present")
            ),
            count_if(state == "present").alias("distinct_present"),
        )
    )


def estimate_coverage(records: DataFrame) -> DataFrame:
    """Estimate distinct lot and artist counts per sale year and overall, in a single scan."""

    def estimate_distinct(name: str) -> Column:
        # Union the sketch with itself: an unmerged sketch's estimate depends on input order,
        # while a union's does not.
        return hll_sketch_estimate(hll_union(name, name)).alias(name)

    yearly = (
        records.filter(all_known(ARTIST, "lot") & real_date("sale_date").isNotNull())
        .groupBy(substring_index("sale_date", "-", 1).alias("sale_year"))
        .agg(
            count("*").alias("records"),
            hll_sketch_agg(xxhash64(*MATCH_KEYS), _SKETCH_BITS).alias("lots"),
            hll_sketch_agg(xxhash64(ARTIST), _SKETCH_BITS).alias("artists"),
        )
    )
    overall = yearly.agg(
        lit("all").alias("sale_year"),
        coalesce(F.sum("records"), lit(0)).alias("records"),
        *(hll_union_agg(name).alias(name) for name in ("lots", "artists")),
    )
    return yearly.unionByName(overall).select(
        "sale_year", "records", estimate_distinct("lots"), estimate_distinct("artists")
    )


def find_frequent_keys(messages: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` of keyed messages, with exact counts.

    Map-side aggregation emits one row per key and task, so hot keys do not skew the shuffle.
    """
    counts = (
        messages.dropna(subset="msg_key")
        .groupBy(decode_utf8("msg_key").alias("msg_key"))
        .agg(count("*").alias("messages"))
    )
    total = messages.agg(count("msg_key")).scalar()
    return counts.withColumn("total_messages", total).filter(
        col("messages") * 100 >= col("total_messages") * min_percent
    )


def priced_lot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of target records whose realized price contains a digit."""
    is_priced = col("realized_price").rlike("[0-9]")
    share = compute_row_share(Dataset(spark, data_dir).target(), is_priced, scale=100)
    return share.toDF("total_rows", "priced_rows", "priced_percent")


def record_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the target's missing values (NULL, 'null' or blank) by source and column."""
    return profile_missing_values(Dataset(spark, data_dir).target())


def approx_distinct_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct lots and artists in the record table, per sale year and overall."""
    return estimate_coverage(Dataset(spark, data_dir).target())


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot keys that account for at least 1% of the topic and skew its partitions."""
    return find_frequent_keys(Dataset(spark, data_dir).messages())
