"""Convert scraped prices to USD using exchange rates inferred from the listings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lag, lead, when

from lotledger.functions.dates import parse_sale_date
from lotledger.functions.prices import CURRENCY_MARKERS
from lotledger.functions.text import all_known, clean_text, lot_digits
from lotledger.operators.frames import evaluate_once
from lotledger.operators.normalize import align_dumps
from lotledger.operators.ordered import with_window_stats, weighted_median
from lotledger.plans.dumps import extract_prices
from lotledger.schema import ARTIST
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset

_NON_USD_CURRENCIES = [code for code in CURRENCY_MARKERS if code != "USD"]
_LOT_KEY = (ARTIST, "lot", "title", "sale_day")


def infer_exchange_rates(listings: DataFrame) -> DataFrame:
    """Infer the ``usd_rate`` for each ``currency`` and ``rate_year`` from aligned listings.

    A lot with estimates in both USD and another currency yields one quote: the ratio of its
    highest low estimate in each. The rate is the exact median of a year's quotes.
    """
    key_cols = {
        ARTIST: clean_text(ARTIST),
        "lot": lot_digits("lot"),
        "title": clean_text("title"),
    }
    lots = _with_sale_day(listings.withColumns(key_cols).filter(all_known(*key_cols)))
    quotes = (
        extract_prices(lots, *_LOT_KEY)
        .filter(
            "field_name = 'estimate_price' AND low_amount > 0 AND sale_day IS NOT NULL"
        )
        .groupBy(*_LOT_KEY)
        .agg(
            *(
                F.max(when(col("currency") == code, col("low_amount"))).alias(code)
                for code in CURRENCY_MARKERS
            )
        )
        .unpivot(["sale_day", "USD"], _NON_USD_CURRENCIES, "currency", "amount")
        .selectExpr("currency", "year(sale_day) AS rate_year", "USD / amount AS value")
        .dropna()
    )
    group_keys = ["currency", "rate_year"]
    counts = materialize(
        quotes.groupBy(*group_keys, "value").agg(count("*").alias("weight"))
    )
    window_stats = with_window_stats(counts, group_keys, ["value"])
    return window_stats.groupBy(*group_keys).agg(weighted_median().alias("usd_rate"))


def in_dollars(listings: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each listing price to USD using its currency's rate for the nearest year.

    Ties go to the earlier year. A non-USD price with no sale date or no available rate converts
    to NULL. ``rates`` has only one row per currency and year, so it is broadcast.
    """
    year = col("rate_year")
    year_window = Window.partitionBy("currency").orderBy("rate_year")
    rate_periods = rates.select(
        col("currency").alias("rate_currency"),
        "rate_year",
        "usd_rate",
        ((lag(year).over(year_window) + year) / 2).alias("after"),
        ((lead(year).over(year_window) + year) / 2).alias("until"),
    ).fillna({"after": float("-inf"), "until": float("inf")})
    join_condition = expr(
        "currency = rate_currency AND after < sale_year AND sale_year <= until"
    )
    rate = when(col("currency") == "USD", 1.0).otherwise(col("usd_rate"))
    dated_listings = _with_sale_day(listings).withColumn(
        "sale_year", F.year("sale_day")
    )
    return (
        extract_prices(dated_listings, "sale_year")
        .join(broadcast(rate_periods), join_condition, "left")
        .select(
            "record_source",
            "scrape_id",
            "field_name",
            "currency",
            "rate_year",
            rate.alias("usd_rate"),
            (col("low_amount") * rate).alias("low_usd"),
            (col("high_amount") * rate).alias("high_usd"),
        )
    )


def convert_prices_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scraped prices to USD at yearly rates inferred from lots listed in two currencies."""
    listings = align_dumps(Dataset(spark, data_dir).dumps())
    return in_dollars(listings, infer_exchange_rates(listings))


def _with_sale_day(listings: DataFrame) -> DataFrame:
    return evaluate_once(listings, "sale_day", parse_sale_date(clean_text("sale_date")))
