"""Jobs that clean and compare provider bulk dumps and rebuild the record table from them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    get,
    lit,
    regexp_extract,
    struct,
    when,
)

from lotledger.functions.dates import normalize_sale_date
from lotledger.functions.dimensions import (
    parse_size_cm,
    metric_size,
    parse_raw_size_cm,
    extract_raw_size,
)
from lotledger.functions.prices import (
    extract_amounts,
    price_amounts,
    price_currency,
    relabel_as_usd,
)
from lotledger.functions.text import (
    all_known,
    all_of,
    clean_text,
    lot_digits,
    tokenize_words,
    word_set,
)
from lotledger.operators.frames import conform_to_schema, evaluate_once
from lotledger.operators.normalize import (
    align_dumps,
    normalize_listings,
    find_undated_listings,
)
from lotledger.plans.merge import merge_into
from lotledger.providers import ARTSY, MUTUALART
from lotledger.schema import ARTIST, MATCH_KEYS, NULL_PLACEHOLDER, PRICE_COLUMNS
from lotledger.sources.dataset import STAGING, TARGET, Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table

_LISTING_KEY = ("record_source", "scrape_id")
_DIMENSION_COLUMNS = ("height_cm", "width_cm", "depth_cm")

# Lengths within this tolerance are treated as equal, to allow for rounding error.
_TOLERANCE_CM = 1e-6


def rebuild_target(
    dumps: Mapping[str, DataFrame],
    staging: VersionedTable,
    target: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Truncate the target, then stage and merge each provider's dump in order.

    Listings with an unparseable sale date are written to ``quarantine`` with their raw values.
    """
    quarantine.replace(find_undated_listings(align_dumps(dumps)))
    target.commit([])
    for provider, dump in dumps.items():
        staging.replace(
            conform_to_schema(normalize_listings(align_dumps({provider: dump})))
        )
        merge_into(target, staging.read())


def extract_prices(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot listings to one row per price, with its raw ``text``, ``amounts`` and ``currency``.

    ``low_amount`` and ``high_amount`` are the first and last amounts. ``extra_cols`` pass through.
    """
    raw_prices = listings.unpivot(
        [*_LISTING_KEY, *extra_cols], PRICE_COLUMNS, "field_name", "text"
    )
    return evaluate_once(raw_prices, "amounts", price_amounts("text")).withColumns(
        {
            "currency": when(col("amounts").isNotNull(), price_currency("text")),
            "low_amount": element_at("amounts", 1).cast("double"),
            "high_amount": element_at("amounts", -1).cast("double"),
        }
    )


def count_relabel_errors(listings: DataFrame) -> DataFrame:
    """Count the parseable prices that 'US$' relabelling misstates, by price field and currency."""
    is_split = F.size(extract_amounts(clean_text("text"))) > F.size("amounts")
    return (
        extract_prices(listings)
        .filter(col("amounts").isNotNull())
        .groupBy("field_name", "currency")
        .agg(
            count("*").alias("prices"),
            count_if(is_split).alias("split_prices"),
            count_if(is_split | (col("currency") != "USD")).alias("misstated"),
        )
    )


def extract_sizes(listings: DataFrame) -> DataFrame:
    """Add height, width and depth columns in cm, parsed from the raw dimension text."""
    raw_sizes = evaluate_once(listings, "stated", extract_raw_size("dimension"))
    parsed_sizes = raw_sizes.withColumn("sides", parse_raw_size_cm("stated"))
    dimension_cols = {
        name: get("sides", index) for index, name in enumerate(_DIMENSION_COLUMNS)
    }
    return parsed_sizes.withColumns(dimension_cols).drop("stated", "sides")


def audit_size_parsing(listings: DataFrame) -> DataFrame:
    """Compare normalized sizes with strictly parsed raw sizes and count findings per provider.

    A parseable raw size is ``kept``, ``misread`` or ``missed`` by normalization. Otherwise the
    finding is ``guessed`` if a normalized size exists, and ``no_size`` if not.
    """
    sizes = evaluate_once(
        extract_sizes(listings), "compact", metric_size(clean_text("dimension"))
    )
    is_parsed = col("height_cm").isNotNull()
    is_converted = col("compact") != NULL_PLACEHOLDER
    sizes_match = all_of(
        F.abs(coalesce(name, lit(-1)) - coalesce(length_cm, lit(-1))) < _TOLERANCE_CM
        for name, length_cm in zip(_DIMENSION_COLUMNS, parse_size_cm("compact"))
    )
    finding = (
        when(~is_parsed, when(is_converted, "guessed").otherwise("no_size"))
        .when(~is_converted, "missed")
        .when(sizes_match, "kept")
        .otherwise("misread")
    )
    return sizes.groupBy("record_source", finding.alias("finding")).agg(
        count("*").alias("listings"), F.min("scrape_id").alias("example_scrape_id")
    )


def find_lot_label_collisions(listings: DataFrame) -> DataFrame:
    """Find match keys shared by distinct lot labels, such as '12' and '12a'.

    Labels are tokenized from their first digit onward, so 'Lot 12A' and '#12a' count as one label.
    """
    label = array_join(
        tokenize_words(regexp_extract(clean_text("lot"), r"(?s)\d.*", 0)), " "
    )
    dated = evaluate_once(
        listings, "sale_date", normalize_sale_date(clean_text("sale_date"))
    )
    return (
        dated.withColumns(
            {ARTIST: clean_text(ARTIST), "label": label, "lot": lot_digits("lot")}
        )
        .filter(all_known(*MATCH_KEYS))
        .groupBy(*MATCH_KEYS)
        .agg(
            count("*").alias("listings"),
            count_distinct("label").alias("labels"),
            F.min("label").alias("first_label"),
            F.max("label").alias("last_label"),
        )
        .filter("labels > 1")
    )


def compare_providers(records: DataFrame) -> DataFrame:
    """Count each artist's lots listed by one or both providers, and conflicts in shared lots.

    Only each provider's latest scrape of a lot is compared.
    """

    def get_latest_listing(provider: str) -> Column:
        listing = struct("scrape_id", "title", "converted_dimension")
        return F.max(when(col("record_source") == provider, listing)).alias(provider)

    mutualart = col(MUTUALART.name)
    artsy = col(ARTSY.name)
    titles, sizes = (
        (mutualart[name], artsy[name]) for name in ("title", "converted_dimension")
    )
    titles_differ = all_known(*titles) & (word_set(titles[0]) != word_set(titles[1]))
    return (
        records.filter(all_known(*MATCH_KEYS))
        .groupBy(*MATCH_KEYS)
        .agg(get_latest_listing(MUTUALART.name), get_latest_listing(ARTSY.name))
        .groupBy(ARTIST)
        .agg(
            count_if(artsy.isNull()).alias("only_mutualart"),
            count_if(mutualart.isNull()).alias("only_artsy"),
            count_if(mutualart.isNotNull() & artsy.isNotNull()).alias("in_both"),
            count_if(titles_differ).alias("title_conflicts"),
            count_if(all_known(*sizes) & (sizes[0] != sizes[1])).alias(
                "size_conflicts"
            ),
        )
    )


def rebuild_from_provider_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the record table from scratch from both dumps and return the written rows."""
    dumps = Dataset(spark, data_dir).dumps()
    target = create_scratch_table(spark, TARGET)
    quarantine = create_scratch_table(spark, "quarantine", align_dumps(dumps).schema)
    rebuild_target(dumps, create_scratch_table(spark, STAGING), target, quarantine)
    return target.read()


def conform_provider_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both dumps as normalized records, dropping listings with an unparseable sale date."""
    return normalize_listings(_load_listings(spark, data_dir))


def normalize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mutualart estimates and realized prices in the record table's 'US$' format."""
    prices = (relabel_as_usd(clean_text(name)).alias(name) for name in PRICE_COLUMNS)
    return _load_listings(spark, data_dir, MUTUALART.name).select("scrape_id", *prices)


def extract_lot_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the digits used as a match key from each listing's lot label."""
    return _load_listings(spark, data_dir).select(
        *_LISTING_KEY, lot_digits("lot").alias("lot")
    )


def normalize_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sale date or date range to a single date, or NULL if unparseable."""
    sale_date = normalize_sale_date(clean_text("sale_date"))
    return _load_listings(spark, data_dir).select(
        *_LISTING_KEY, sale_date.alias("sale_date")
    )


def normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a normalized metric size string from each listing's free-text dimensions."""
    size = metric_size(clean_text("dimension"))
    return _load_listings(spark, data_dir).select(
        *_LISTING_KEY, size.alias("converted_dimension")
    )


def parse_price_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each scraped price into a currency and its first and last amounts."""
    return extract_prices(_load_listings(spark, data_dir)).select(
        *_LISTING_KEY, "field_name", "currency", "low_amount", "high_amount"
    )


def price_relabel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mutualart prices where 'US$' relabelling changes the currency or splits an amount."""
    return count_relabel_errors(_load_listings(spark, data_dir, MUTUALART.name))


def parse_size_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly parse each scraped size into centimetres, handling inches and fractions."""
    return extract_sizes(_load_listings(spark, data_dir)).select(
        *_LISTING_KEY, *_DIMENSION_COLUMNS
    )


def size_misread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scraped sizes that normalization preserves, parses incorrectly or misses."""
    return audit_size_parsing(_load_listings(spark, data_dir))


def lot_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct lots that a merge would conflate because their labels have the same digits."""
    return find_lot_label_collisions(_load_listings(spark, data_dir))


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's lots found in one or both dumps, and conflicts in shared lots."""
    return compare_providers(conform_provider_union(spark, data_dir))


def _load_listings(spark: SparkSession, data_dir: str, *providers: str) -> DataFrame:
    dumps = Dataset(spark, data_dir).dumps()
    return align_dumps({name: dumps[name] for name in providers or dumps})
