"""Typed views of the records, and the price reports built on them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    least,
    lit,
    lower,
    percentile_approx,
    struct,
    trim,
    try_divide,
    when,
    year,
)

from lotledger.functions.dates import real_date
from lotledger.functions.dimensions import parse_size_cm
from lotledger.functions.prices import dollar_amount, parse_usd_range
from lotledger.functions.text import (
    all_known,
    is_known,
    known_or_null,
    all_not_null,
    whole_number,
    word_set,
)
from lotledger.operators.frames import ensure_min_partitions
from lotledger.operators.normalize import normalize_messages
from lotledger.operators.ordered import with_window_stats, weighted_median
from lotledger.schema import ARTIST, HOUSE, MATCH_KEYS, MATCH_TEXT_COLUMNS
from lotledger.session import materialize, new_scratch_path
from lotledger.sources.dataset import Dataset
from lotledger.sources.tables import VersionedTable

_PUBLISHED_TEXT_COLUMNS = (
    "artfacts_artist_name",
    "title",
    "medium",
    "converted_dimension",
    "category",
    "lot",
    *MATCH_TEXT_COLUMNS,
)
_LISTING_KEY = ("record_source", *MATCH_KEYS, "title")
_ARTWORK_KEY = (ARTIST, "title", "artwork_created_date", "converted_dimension")

# Lowercased values that providers use in place of a realized price for unsold lots.
_UNSOLD_MARKERS = ("not sold", "bought in")

# Maximum quantile rank error, as a fraction of the artist's price count.
_QUANTILE_ERROR = 0.001


def typed_records(records: DataFrame) -> DataFrame:
    """Cast record columns to integers, dates and USD amounts. Invalid values become NULL."""
    low, high = parse_usd_range("estimate_price")
    return records.select(
        known_or_null("record_source").alias("record_source"),
        whole_number(ARTIST).alias("artist_id"),
        *(known_or_null(name).alias(name) for name in _PUBLISHED_TEXT_COLUMNS),
        real_date("sale_date").alias("sale_day"),
        year(real_date("sale_date")).alias("sale_year"),
        low.alias("estimate_low_usd"),
        high.alias("estimate_high_usd"),
        dollar_amount("realized_price").alias("realized_usd"),
    )


def publish(records: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with typed records partitioned by year, and return it."""
    typed = typed_records(records)
    table = VersionedTable(records.sparkSession, location, typed.schema)
    # Rebalancing produces well-sized files and, unlike repartitioning, splits skewed years.
    table.commit([table.write(typed.hint("rebalance", "sale_year"), "sale_year")])
    return table.read().select(typed.columns)


def parse_numeric_sizes(records: DataFrame) -> DataFrame:
    """Parse each distinct valid dimension string into centimetres, with area and record count."""
    height, width, depth = parse_size_cm("converted_dimension")
    return (
        records.groupBy("converted_dimension")
        .count()
        .select(
            "converted_dimension",
            height.alias("height_cm"),
            width.alias("width_cm"),
            depth.alias("depth_cm"),
            (height * width).alias("area_cm2"),
            col("count").alias("records"),
        )
        .dropna(subset="height_cm")
    )


def build_price_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's estimate and realized price.

    The first window pass detects price changes in a listing's messages. The second runs over
    only the changes, assigning version numbers and ending each version where the next begins.
    """
    order_columns = ["msg_time", "msg_id"]
    scrapes = messages.filter(all_known(*MATCH_KEYS)).select(
        *_LISTING_KEY,
        *order_columns,
        struct("estimate_price", "realized_price").alias("value"),
        lit(1).alias("weight"),
    )
    changes = (
        with_window_stats(materialize(scrapes), _LISTING_KEY, order_columns)
        .filter("previous IS DISTINCT FROM value")
        .select(
            *_LISTING_KEY,
            *order_columns,
            "value.*",
            (col("total") + 1).alias("past_last"),
            struct("msg_time", col("running").alias("position")).alias("value"),
            "weight",
        )
    )
    next_position = coalesce("following.position", "past_last")
    return with_window_stats(materialize(changes), _LISTING_KEY, order_columns).select(
        *_LISTING_KEY,
        col("running").cast("int").alias("version_no"),
        "estimate_price",
        "realized_price",
        col("msg_time").alias("valid_from"),
        col("following.msg_time").alias("valid_to"),
        (next_position - col("value.position")).alias("messages"),
    )


def aggregate_yearly_results(records: DataFrame) -> DataFrame:
    """Compute lot counts and the total, exact median and maximum price per artist and year.

    The median is derived from the cumulative lot count over distinct prices, which avoids
    collecting an artist's prices in memory.
    """
    group_keys = [ARTIST, "sale_year"]
    price = col("value")
    lots_per_price = (
        records.filter(all_known(ARTIST, "lot") & real_date("sale_date").isNotNull())
        .groupBy(*MATCH_KEYS)
        .agg(F.max(dollar_amount("realized_price")).alias("value"))
        .groupBy(ARTIST, year(real_date("sale_date")).alias("sale_year"), "value")
        .agg(count("*").alias("lots"), count(price).alias("weight"))
    )
    return (
        with_window_stats(materialize(lots_per_price), group_keys, ["value"])
        .groupBy(*group_keys)
        .agg(
            F.sum("lots").alias("lots"),
            F.sum("weight").alias("priced_lots"),
            F.sum(price * col("weight")).alias("total_usd"),
            weighted_median().alias("median_usd"),
            F.max(price).alias("top_usd"),
        )
    )


def aggregate_house_results(records: DataFrame) -> DataFrame:
    """Compute sold and unsold lot counts and estimate accuracy per auction house and year.

    House names are normalized to their sorted words; names with no words are dropped. Each lot
    counts once and is sold if any of its realized prices contains a digit, in any currency. It is
    ``compared`` if a row has both price and estimate in USD, using the highest such price.
    """
    low, high = parse_usd_range("estimate_price")
    price = dollar_amount("realized_price")
    usd_amounts = struct(price.alias("price"), low.alias("low"), high.alias("high"))
    price_text = lower(trim(coalesce("realized_price", lit(""))))
    return (
        records.filter(
            all_known(ARTIST, "lot", HOUSE) & real_date("sale_date").isNotNull()
        )
        .withColumn("house", array_join(word_set(HOUSE), " "))
        .filter("house != ''")
        .groupBy("house", *MATCH_KEYS)
        .agg(
            bool_or(price_text.rlike("[0-9]")).alias("is_sold"),
            bool_or(price_text.isin(*_UNSOLD_MARKERS)).alias("is_unsold"),
            F.max(when(all_not_null(price, low), usd_amounts)).alias("in_dollars"),
        )
        .select("*", "in_dollars.*")
        .groupBy("house", year(real_date("sale_date")).alias("sale_year"))
        .agg(
            count("*").alias("lots"),
            count_if("is_sold").alias("sold"),
            count_if(col("is_unsold") & ~col("is_sold")).alias("unsold"),
            count("price").alias("compared"),
            count_if(col("price") < least("low", "high")).alias("below_estimate"),
            count_if(col("price") > greatest("low", "high")).alias("above_estimate"),
        )
        .withColumn("sell_through", try_divide("sold", col("sold") + col("unsold")))
    )


def find_resales(records: DataFrame) -> DataFrame:
    """Return each resale of an artwork with its previous sale and the price ratio."""
    sales = (
        records.filter(all_known(*_ARTWORK_KEY))
        .withColumns({"title": lower("title"), "sale_day": real_date("sale_date")})
        .filter(col("sale_day").isNotNull() & (dollar_amount("realized_price") > 0))
        .groupBy(*_ARTWORK_KEY, "sale_day")
        .agg(F.max(dollar_amount("realized_price")).alias("price_usd"))
    )
    # Aggregation leaves one row per artwork and day, which bounds the window partition size.
    artwork_window = Window.partitionBy(*_ARTWORK_KEY).orderBy("sale_day")
    return (
        sales.withColumn("previous_day", lag("sale_day").over(artwork_window))
        .withColumn("previous_usd", lag("price_usd").over(artwork_window))
        .dropna(subset="previous_day")
        .withColumn("price_ratio", col("price_usd") / col("previous_usd"))
    )


def estimate_price_percentiles(records: DataFrame) -> DataFrame:
    """Compute the count and approximate p10, p50 and p90 of realized USD prices per artist."""
    percentiles = (10, 50, 90)
    quantiles = percentile_approx(
        "price", [pct / 100 for pct in percentiles], int(1 / _QUANTILE_ERROR)
    )
    return (
        records.filter(is_known(ARTIST))
        .select(ARTIST, dollar_amount("realized_price").alias("price"))
        .dropna()
        .groupBy(ARTIST)
        .agg(
            count("*").alias("prices"),
            *(
                quantiles[index].alias(f"p{pct}_usd")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def publish_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the record table with typed columns and NULLs, partitioned by year."""
    return publish(
        Dataset(spark, data_dir).target(), new_scratch_path(spark, "typed_records")
    )


def dimensions_in_centimetres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored dimension strings to centimetres for search and comparison."""
    return parse_numeric_sizes(Dataset(spark, data_dir).target())


def lot_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's price history across scrapes, which merging does not preserve."""
    return build_price_history(
        normalize_messages(ensure_min_partitions(Dataset(spark, data_dir).messages()))
    )


def artist_year_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's yearly auction results, deduplicated by lot."""
    return aggregate_yearly_results(Dataset(spark, data_dir).target())


def house_year_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction house's yearly sell-through rate and estimate accuracy."""
    return aggregate_house_results(Dataset(spark, data_dir).target())


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat sales of the same artwork across auctions, with the change in price."""
    return find_resales(Dataset(spark, data_dir).target())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's approximate price percentiles over all stored results."""
    return estimate_price_percentiles(Dataset(spark, data_dir).target())
