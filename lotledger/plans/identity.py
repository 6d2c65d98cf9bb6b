"""Entity resolution jobs for artist ids, auction house names and titles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, size, struct

from lotledger.functions.text import (
    all_known,
    fingerprint,
    is_digits,
    is_known,
    word_set,
)
from lotledger.operators.components import components_by_shared_tag
from lotledger.operators.containment import containment_join
from lotledger.operators.frames import count_copies
from lotledger.operators.similarity import find_similar_sets
from lotledger.operators.skew import grid_salted_join, lookup_join
from lotledger.schema import ARTIST, HOUSE, MATCH_KEYS, PROVIDER_ID
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset

_LISTED_ARTWORK_KEY = (*MATCH_KEYS, "title", "converted_dimension")


def build_artist_crosswalk(records: DataFrame) -> DataFrame:
    """Map each provider artist id to its most frequent canonical id, with support counts."""
    top_candidate = F.min(struct((-col("copies")).alias("fewer_rows"), ARTIST))
    return (
        count_copies(
            records.filter(all_known(*PROVIDER_ID, ARTIST)), *PROVIDER_ID, ARTIST
        )
        .groupBy(*PROVIDER_ID)
        .agg(
            top_candidate[ARTIST].alias(ARTIST),
            F.max("copies").alias("supporting_rows"),
            F.sum("copies").alias("total_rows"),
            count("*").alias("candidate_ids"),
        )
    )


def cluster_artist_ids(records: DataFrame) -> DataFrame:
    """Group numeric artist ids into connected components linked by shared provider ids."""
    id_pairs = materialize(
        records.filter(is_digits(ARTIST)).select(ARTIST, *PROVIDER_ID).distinct()
    )
    node_tags = id_pairs.filter(all_known(*PROVIDER_ID)).select(
        ARTIST, struct(*PROVIDER_ID)
    )
    clusters = _summarize_components(
        id_pairs.select(ARTIST).distinct(), node_tags, F.min(ARTIST).alias("group_id")
    )
    return clusters.select(ARTIST, "group_id", "group_size")


def resolve_house_aliases(records: DataFrame) -> DataFrame:
    """Cluster house names by shared lots and map each to its cluster's most frequent name."""
    with_house = records.filter(is_known(HOUSE))
    node_tags = with_house.filter(
        all_known(*_LISTED_ARTWORK_KEY) & col(HOUSE).rlike(r"\p{L}")
    ).select(HOUSE, fingerprint(*_LISTED_ARTWORK_KEY))
    most_frequent_name = F.min(struct((-col("records")).alias("fewer_rows"), HOUSE))[
        HOUSE
    ]
    clusters = _summarize_components(
        with_house.groupBy(HOUSE).agg(count("*").alias("records")),
        node_tags,
        most_frequent_name.alias("canonical_name"),
    )
    return clusters.select(HOUSE, "canonical_name", "group_size", "records")


def find_nested_house_names(records: DataFrame) -> DataFrame:
    """Find pairs of house names where one name's word set is a proper subset of the other's."""
    names = records.filter(is_known(HOUSE)).select(HOUSE).distinct()
    names = materialize(names.withColumn("words", word_set(HOUSE))).filter(
        "size(words) > 0"
    )
    pairs = materialize(
        containment_join(names, names, keys=[], sets=["words"])
        .withColumn("extra_words", size("whole_words") - size("part_words"))
        .filter("extra_words > 0")
    )
    for name_col, words_col in (
        ("short_name", "part_words"),
        ("long_name", "whole_words"),
    ):
        pairs = grid_salted_join(pairs, names.toDF(name_col, words_col), [words_col])
    return pairs.select("short_name", "long_name", "extra_words")


def find_similar_titles(records: DataFrame) -> DataFrame:
    """Find title pairs per artist whose word sets have a Jaccard similarity of at least 0.75."""
    titles = records.filter(all_known(ARTIST, "title"))
    return find_similar_sets(
        titles.select(ARTIST, word_set("title").alias("words")), ARTIST
    )


def _summarize_components(
    nodes: DataFrame, node_tags: DataFrame, agg_expr: Column
) -> DataFrame:
    """Add each component's size and ``agg_expr`` to ``nodes``, keyed by its first column."""
    id_col = nodes.columns[0]
    labels = components_by_shared_tag(node_tags).withColumnRenamed("node", id_col)
    members = materialize(
        nodes.join(labels, id_col, "left").withColumn(
            "component", coalesce("component", id_col)
        )
    )
    component_stats = members.groupBy("component").agg(
        agg_expr, count("*").alias("group_size")
    )
    return lookup_join(members, component_stats, ["component"], "inner")


def artist_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map provider artist ids to canonical ids, exposing those with multiple candidates."""
    return build_artist_crosswalk(Dataset(spark, data_dir).all_records())


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids linked directly or transitively by shared provider ids."""
    return cluster_artist_ids(Dataset(spark, data_dir).all_records())


def organization_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick a canonical name per auction house from the name variants that share lots."""
    return resolve_house_aliases(Dataset(spark, data_dir).all_records())


def organization_name_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair short and long forms of auction house names by word set containment."""
    return find_nested_house_names(Dataset(spark, data_dir).all_records())


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles per artist that may refer to the same work."""
    return find_similar_titles(Dataset(spark, data_dir).target())
