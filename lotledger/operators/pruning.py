"""Prune a large table to the files and rows that a batch of staged records can affect."""

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lotledger.operators.matching import KEY_RANGE, MatchRule, count_match_keys
from lotledger.schema import ARTIST
from lotledger.session import materialize
from lotledger.settings import MAX_LISTED_KEYS, SMALL_FILE_BYTES, setting

SALE_ORDER = ("sale_date", ARTIST, "lot")
# A pushdown filter is not worthwhile for a batch with more distinct sale dates than this.
_MAX_DATES_IN_FILTER = 1000
# These two limit the size of the key sample used to compute range bounds.
_SAMPLES_PER_RANGE = 100
_MAX_RANGES = 20_000
# A task can sort this many records, and their merged output, without spilling.
_ROWS_PER_RANGE = 300_000


@dataclass(frozen=True)
class MergeScope:
    """The ``files`` affected by a batch, a predicate for candidate rows, and per-key ``counts``."""

    files: frozenset[str]
    may_match: Column
    counts: DataFrame


def cluster_by_sale(records: DataFrame) -> DataFrame:
    """Range-partition records by sale date, artist and lot, so that each sale spans few files.

    The sort key ends with a hash salt, so hot keys such as the placeholder's are also split.
    """
    salt = xxhash64(spark_partition_id(), *records.columns)
    partitioned = records.withColumn("spread", salt).repartitionByRange(
        *SALE_ORDER, "spread"
    )
    return partitioned.drop("spread")


def copartition_by_sale_range(
    target: DataFrame, staged: DataFrame, rule: MatchRule, num_ranges: int
) -> tuple[DataFrame, DataFrame, MatchRule]:
    """Assign both sides to about ``num_ranges`` shared sale ranges and return them with a join rule.

    The join output is clustered by sale without another shuffle. A key never spans ranges, so there
    must be no hot keys. The bounds only affect which task gets a row. Large row counts get more
    ranges, since duplicates compress well on disk but take up their full size in memory.
    """
    target_key = _sale_sort_key(rule, "target")
    staged_key = _sale_sort_key(rule, "staged")
    keys = target.select(target_key).union(staged.select(staged_key))
    row_count = max(keys.count(), 1)
    num_ranges = min(max(num_ranges, ceil(row_count / _ROWS_PER_RANGE)), _MAX_RANGES)
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / row_count)
    sample = sorted(keys.sample(fraction, seed=0).toArrow().column(0).to_pylist())
    bounds = sorted(
        {sample[len(sample) * n // num_ranges] for n in range(1, num_ranges) if sample}
    )
    return (
        target.withColumn(KEY_RANGE, _find_range_index(target_key, bounds)),
        staged.withColumn(KEY_RANGE, _find_range_index(staged_key, bounds)),
        rule.in_ranges(len(bounds) + 1),
    )


def build_sale_date_filter(batch: DataFrame) -> Column:
    """Build a filter on the batch's sale dates, so that a scan can skip files of other sales."""
    dates = batch.select("sale_date").dropna().distinct().take(_MAX_DATES_IN_FILTER + 1)
    if len(dates) > _MAX_DATES_IN_FILTER:
        return lit(True)
    return col("sale_date").isin([date for (date,) in dates])


def prune_by_batch_keys(df: DataFrame, batch: DataFrame, key: Column) -> DataFrame:
    """Drop rows whose ``key`` is not in the batch, if that is possible without a shuffle.

    The keys of a small batch are broadcast. A larger batch leaves ``df`` unchanged, so this is
    only a prefilter for a join on the key and cannot replace it.
    """
    if batch.count() > setting(df.sparkSession, MAX_LISTED_KEYS):
        return df
    keys = broadcast(batch.select(key.alias("batch_key")).distinct())
    return df.join(keys, key == col("batch_key"), "left_semi")


def find_merge_scope(
    target: DataFrame, staged: DataFrame, rule: MatchRule
) -> MergeScope:
    """Find a batch's merge scope in one scan of the match columns for its sale dates.

    A file is affected if it shares a key with a staged row, or is small. Only the paths of those
    files are collected to the driver.
    """
    compares_dates = "sale_date" in set(rule.keys) - set(rule.numeric_keys)
    may_match = build_sale_date_filter(staged) if compares_dates else lit(True)
    file_path = col("_metadata.file_path").alias("file")
    candidates = target.filter(may_match).select(*rule.keys, *rule.texts, file_path)
    is_shared = expr("left_rows > 0 AND right_rows > 0")
    counts = count_match_keys(candidates, staged, rule, gather=["target_file"])
    counts = materialize(counts.filter(is_shared | (col("load") > 1)))
    # Spark applies this filter to the file listing, so larger files are never opened.
    is_small = col("_metadata.file_size") < setting(
        target.sparkSession, SMALL_FILE_BYTES
    )
    matched_files = counts.filter(is_shared).select(explode("target_file"))
    files = (
        matched_files.union(target.filter(is_small).select(file_path))
        .distinct()
        .collect()
    )
    return MergeScope(
        frozenset(_normalize_path(url) for (url,) in files), may_match, counts
    )


def exclude_files_from_paths(
    target: DataFrame, paths: Iterable[str], files: frozenset[str]
) -> list[str]:
    """Return the ``paths`` of ``target`` without ``files``. Unaffected directories stay one path."""
    input_files = set(map(_normalize_path, target.inputFiles()))
    if not files <= input_files:
        raise ValueError(f"{min(files - input_files)} is not a file of the table.")
    intact_dirs = set(paths) - set(map(_parent_dir, files))
    return sorted(
        {
            _parent_dir(f) if _parent_dir(f) in intact_dirs else f
            for f in input_files - files
        }
    )


def _sale_sort_key(rule: MatchRule, side: str) -> Column:
    """Build a binary key that sorts by sale and is equal for matching rows."""
    values = dict(zip(rule.keys, rule.key_values()))
    parts = [values[name] for name in SALE_ORDER if name in values]
    return (
        concat_ws("\0", *parts, F.hex(rule.join_key(side))).cast("binary").alias("key")
    )


def _find_range_index(key: Column, bounds: list[bytes]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = array(*map(lit, bounds)).cast("array<binary>")
    steps = lit([2**power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(acc: Column, step: Column) -> Column:
        candidate = acc.passed + step
        index = when(get(bounds_array, candidate - 1) <= acc.key, candidate).otherwise(
            acc.passed
        )
        return struct(acc.key.alias("key"), index.alias("passed"))

    initial = struct(key.alias("key"), lit(0).alias("passed"))
    # Make the result non-nullable, or a join would repeat the search in an inferred null filter.
    return coalesce(aggregate(steps, initial, advance).passed, lit(0))


def _normalize_path(url: str) -> str:
    return unquote(url.replace(":///", ":/", 1))


def _parent_dir(file: str) -> str:
    return file.rpartition("/")[0]
