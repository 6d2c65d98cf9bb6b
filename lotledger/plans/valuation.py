"""Lot valuation from historical results: a repeat-sales price index and comparable sales."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, get, lit, ln, struct, year

from lotledger.functions.dates import real_date
from lotledger.functions.dimensions import parse_size_mm
from lotledger.functions.prices import dollar_amount
from lotledger.functions.text import all_known, tokenize_words
from lotledger.operators.frames import evaluate_once
from lotledger.operators.nearest import find_nearest_prior_points
from lotledger.plans.market import find_resales
from lotledger.schema import ARTIST
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset

_PEER_GROUP_KEY = (ARTIST, "technique")
_ITEM_COLUMNS = (*_PEER_GROUP_KEY, "lot", "day", "x", "y")


def price_index(resales_df: DataFrame) -> DataFrame:
    """Fit a yearly price index to :func:`find_resales` output by least squares on log price ratios.

    Uses the repeat-sales regression of Bailey, Muth and Nourse (1963). Years that are not linked
    by resales are not comparable, so each connected component uses its earliest year as its
    ``base_year``, with an index of 100.

    Spark aggregates the resales per pair of years. Only these aggregates, bounded by the number of
    year pairs, are collected to the driver to solve the normal equations.
    """
    year_pairs = (
        resales_df.groupBy(
            year("previous_day").alias("bought"), year("sale_day").alias("sold")
        )
        .agg(count("*"), F.sum(ln("price_ratio")))
        .filter("bought != sold")
        .toArrow()
    )
    buy_years, sell_years, counts, log_returns = (
        column.to_numpy() for column in year_pairs.columns
    )
    years = np.union1d(buy_years, sell_years)
    buy_idx = np.searchsorted(years, buy_years)
    sell_idx = np.searchsorted(years, sell_years)
    base_idx = _connected_components(buy_idx, sell_idx, len(years))

    normal_matrix = np.zeros((len(years), len(years)))
    normal_matrix[buy_idx, sell_idx] = normal_matrix[sell_idx, buy_idx] = -counts
    pair_counts = -normal_matrix.sum(axis=1)
    np.fill_diagonal(normal_matrix, pair_counts)
    net_log_returns = np.bincount(sell_idx, log_returns, len(years)) - np.bincount(
        buy_idx, log_returns, len(years)
    )
    log_levels = np.zeros(len(years))
    non_base = years[base_idx] != years
    log_levels[non_base] = np.linalg.solve(
        normal_matrix[np.ix_(non_base, non_base)], net_log_returns[non_base]
    )
    index_columns = {
        "sale_year": years,
        "base_year": years[base_idx],
        "pairs": pair_counts.astype(np.int64),
        "price_index": 100 * np.exp(log_levels),
    }
    return resales_df.sparkSession.createDataFrame(pa.table(index_columns))


def find_comparables(
    staged_df: DataFrame, target_df: DataFrame, k: int = 5
) -> DataFrame:
    """Find each staged lot's ``k`` prior sales nearest in size, with the same artist and technique.

    The technique is the first word of the medium. Ties are broken by latest date, then highest
    price. Rows are deduplicated, keeping each target lot's highest USD price. Records missing an
    artist, technique, valid date or parseable size are excluded.
    """
    sales_df = (
        _comparable_items(target_df.filter(dollar_amount("realized_price") > 0))
        .groupBy(*_ITEM_COLUMNS)
        .agg(struct((-F.max("price")).alias("negated_price"), "lot").alias("detail"))
    )
    lots_df = _comparable_items(staged_df).select(*_ITEM_COLUMNS).distinct()
    return find_nearest_prior_points(
        materialize(lots_df), materialize(sales_df), _PEER_GROUP_KEY, k
    ).selectExpr(
        ARTIST,
        "lot",
        "day AS sale_day",
        "technique",
        "x AS height_mm",
        "y AS width_mm",
        "rank AS comp_rank",
        "point_detail.lot AS comp_lot",
        "point_day AS comp_sale_day",
        "point_x AS comp_height_mm",
        "point_y AS comp_width_mm",
        "-point_detail.negated_price AS comp_price_usd",
        "distance AS distance_mm",
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly repeat-sales price index, which controls for the mix of works sold."""
    return price_index(find_resales(Dataset(spark, data_dir).target()))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each staged lot's five prior sales of the same artist and technique, nearest in size."""
    dataset = Dataset(spark, data_dir)
    return find_comparables(dataset.staging(), dataset.target())


def _comparable_items(records: DataFrame) -> DataFrame:
    """Return the records eligible for comparison, with height and width as ``x`` and ``y``."""
    height, width = parse_size_mm("converted_dimension")
    features = struct(
        get(tokenize_words("medium"), 0).alias("technique"),
        coalesce("lot", lit("")).alias("lot"),
        real_date("sale_date").alias("day"),
        height.alias("x"),
        width.alias("y"),
    )
    return (
        evaluate_once(records.filter(all_known(ARTIST, "medium")), "traits", features)
        .select(ARTIST, "traits.*", dollar_amount("realized_price").alias("price"))
        .dropna(subset=_ITEM_COLUMNS)
    )


def _connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node in its component, given ``src``-``dst`` edges."""
    labels = np.arange(num_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels
