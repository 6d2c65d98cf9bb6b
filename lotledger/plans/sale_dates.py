"""Impute missing sale dates from other records of the same sale, so undated records can match.

A record's *donors* are the dated records whose auction house and sale title contain every word of
its own. The search runs on distinct word sets, and only undated records are shuffled as full rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, datediff, lit, when

from lotledger.functions.dates import parse_sale_date, real_date
from lotledger.functions.text import clean_text, is_known, known_or_null, word_set
from lotledger.operators.containment import containment_join
from lotledger.operators.frames import prefix_columns, union_all
from lotledger.operators.skew import lookup_join
from lotledger.schema import HOUSE, MATCH_TEXT_COLUMNS, RECORD_COLUMNS, SALE_TITLE
from lotledger.session import materialize
from lotledger.sources.dataset import STAGING, TARGET, Dataset
from lotledger.sources.tables import VersionedTable

# Donors whose dates span more days than this cannot belong to the same sale.
_MAX_SALE_DAYS = 7
_WORD_SET_COLUMNS = ["house_words", "title_words"]
_OUTCOMES = ("filled", "ambiguous", "no_donor")


def find_donor_dates(records: DataFrame) -> DataFrame:
    """Return the donors' ``first_day`` and ``last_day`` for each name variant of an undated sale."""
    parsed_date = coalesce(
        real_date("sale_date"), parse_sale_date(clean_text("sale_date"))
    )
    name_variants = materialize(
        records.select(*MATCH_TEXT_COLUMNS, "sale_date")
        .distinct()
        .withColumns({**_sale_words(), "day": parsed_date})
        .groupBy(*_WORD_SET_COLUMNS)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            bool_or(~is_known("sale_date")).alias("is_wanted"),
        )
    ).filter("size(house_words) > 0 AND size(title_words) > 0")
    donors = name_variants.filter("first_day IS NOT NULL")
    pairs = materialize(
        containment_join(
            donors, name_variants.filter("is_wanted"), [], _WORD_SET_COLUMNS
        )
    )
    return (
        lookup_join(
            pairs,
            prefix_columns(donors, "whole_"),
            [f"whole_{name}" for name in _WORD_SET_COLUMNS],
            "inner",
        )
        .groupBy(*(col(f"part_{name}").alias(name) for name in _WORD_SET_COLUMNS))
        .agg(
            F.min("whole_first_day").alias("first_day"),
            F.max("whole_last_day").alias("last_day"),
        )
    )


def impute_sale_dates(records: DataFrame, donor_dates: DataFrame) -> DataFrame:
    """Impute missing sale dates and add an ``outcome``: dated, filled, ambiguous or no_donor.

    An undated record gets the latest date from :func:`find_donor_dates` if its donors' dates span
    at most a week.
    """
    undated = records.filter(~is_known("sale_date")).withColumns(_sale_words())
    is_same_sale = datediff("last_day", "first_day") <= _MAX_SALE_DAYS
    imputed = lookup_join(undated, donor_dates, _WORD_SET_COLUMNS).withColumns(
        {
            "sale_date": when(is_same_sale, col("last_day").cast("string")).otherwise(
                col("sale_date")
            ),
            "outcome": when(is_same_sale, "filled")
            .when(~is_same_sale, "ambiguous")
            .otherwise("no_donor"),
        }
    )
    dated = records.filter(is_known("sale_date")).withColumn("outcome", lit("dated"))
    return dated.unionByName(imputed.select(dated.columns))


def backfill_sale_dates(tables: Mapping[str, VersionedTable]) -> DataFrame:
    """Rewrite each table using donors from all tables, and return the originally undated rows."""
    base_versions = {name: table.version() for name, table in tables.items()}
    records = {
        name: table.read_paths(base_versions[name].paths)
        for name, table in tables.items()
    }
    donor_dates = materialize(find_donor_dates(union_all(records.values())))
    reports = []
    for name, table in tables.items():
        folders = table.write_split(
            impute_sale_dates(records[name], donor_dates), "outcome"
        )
        table.commit(folders.values(), base_versions[name])
        reports += [
            table.read_paths(folders.of(outcome)).select(
                lit(name).alias("table_name"),
                *RECORD_COLUMNS,
                lit(outcome).alias("outcome"),
            )
            for outcome in _OUTCOMES
        ]
    return union_all(reports)


def fill_missing_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute sale dates in the target and staging, and report each undated record's outcome."""
    dataset = Dataset(spark, data_dir)
    tables = {"target": TARGET, "staging": STAGING}
    return backfill_sale_dates(
        {name: dataset.working_table(table) for name, table in tables.items()}
    )


def _sale_words() -> dict[str, Column]:
    return {
        name: word_set(known_or_null(column))
        for name, column in zip(_WORD_SET_COLUMNS, (HOUSE, SALE_TITLE))
    }
