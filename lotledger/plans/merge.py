"""Jobs that merge staged records into the record table, and the individual merge steps."""

import re
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, floor, lit, spark_partition_id
from pyspark.sql.types import StructType

from lotledger.functions.text import all_not_null
from lotledger.operators.frames import estimated_bytes, union_all
from lotledger.operators.matching import (
    KEY_RANGE,
    RELAXED_RULE,
    STRICT_RULE,
    MatchRule,
    count_match_keys,
    find_hot_match_keys,
    match_join,
    split_by_hot_keys,
    find_unmatched_staged,
    unmatched_target,
)
from lotledger.operators.pruning import (
    SALE_ORDER,
    cluster_by_sale,
    find_merge_scope,
    copartition_by_sale_range,
    exclude_files_from_paths,
)
from lotledger.operators.survivorship import MERGED, apply_survivorship_rules
from lotledger.operators.upsert import (
    upsert,
    upsert_best_match,
    replace_null_placeholders,
)
from lotledger.schema import HOUSE, MATCH_COLUMNS, MATCH_KEYS, SALE_TITLE, string_fields
from lotledger.settings import SMALL_FILE_BYTES, setting
from lotledger.sources.dataset import Dataset
from lotledger.sources.tables import Version, VersionedTable, create_scratch_table

# Columns displayed for each side of a pair, keyed by the suffix after "target_" or "staged_".
PAIR_DISPLAY_COLUMNS = {
    "source": "record_source",
    "title": "title",
    "organization": HOUSE,
    "sale_title": SALE_TITLE,
}

# Up to this many files, a full rewrite is faster than file pruning.
_FILE_COUNT_THRESHOLD = 32
# Clustering by sale is not worth the cost below this multiple of the small-file size.
_CLUSTERING_FILE_THRESHOLD = 8
# Clustered files per directory ("shelf"), which keeps each version's path list short.
_FILES_PER_SHELF = 256
# Approximate bytes of stored and staged input per merge task.
_BYTES_PER_RANGE = 32 * 2**20

# Computes the output rows for a set of keys from the stored rows, the staged rows, the match rule
# and optional precomputed key counts.
ChangeFn = Callable[[DataFrame, DataFrame, MatchRule, DataFrame | None], DataFrame]


def merge_into(
    target: VersionedTable,
    staged: DataFrame,
    rule: MatchRule = STRICT_RULE,
    base: Version | None = None,
    **notes,
) -> Version:
    """Upsert staged records into the table as of ``base``, in one commit with ``notes``."""
    return rewrite_affected_files(target, staged, _upsert_or_load, rule, base, **notes)


def merge_best_into(target: VersionedTable, staged: DataFrame) -> Version:
    """Like :func:`merge_into`, but use only each stored row's best match to avoid fan-out."""
    return rewrite_affected_files(
        target,
        staged,
        lambda stored, batch, rule, _: upsert_best_match(stored, batch, rule),
    )


def delete_from(
    target: VersionedTable, staged: DataFrame, rule: MatchRule = STRICT_RULE
) -> Version:
    """Delete the stored rows that a staged record matches, in one commit."""
    return rewrite_affected_files(target, staged, unmatched_target, rule)


def rewrite_affected_files(
    target: VersionedTable,
    staged: DataFrame,
    change_fn: ChangeFn,
    rule: MatchRule = STRICT_RULE,
    base: Version | None = None,
    **notes,
) -> Version:
    """Apply ``change_fn``, which must work per key and leave keys outside the batch unchanged.

    Output is clustered by sale, and files that share no key with the batch are reused in the new
    version. A batch covering a few sales therefore reads and rewrites only a few files.
    """
    base = base or target.version()
    stored = target.read_paths(base.paths)
    unchanged_paths = []
    affected = stored
    counts = None
    passthrough_dfs = []
    if len(stored.inputFiles()) > _FILE_COUNT_THRESHOLD:
        scope = find_merge_scope(stored, staged, rule)
        unchanged_paths = exclude_files_from_paths(stored, base.paths, scope.files)
        stored = target.read_paths(sorted(scope.files))
        affected = stored.filter(scope.may_match)
        counts = scope.counts
        passthrough_dfs = [stored.filter(~scope.may_match.eqNullSafe(True))]

    input_bytes = estimated_bytes(stored) + estimated_bytes(staged)
    min_clustering_bytes = _CLUSTERING_FILE_THRESHOLD * setting(
        target.spark, SMALL_FILE_BYTES
    )
    if input_bytes < min_clustering_bytes:
        rows = union_all([change_fn(affected, staged, rule, counts), *passthrough_dfs])
        return target.commit([*unchanged_paths, target.write(rows)], base, **notes)
    if stored.inputFiles():
        ranges = _estimate_range_count(
            stored, staged, max(min_clustering_bytes, _BYTES_PER_RANGE)
        )
        rows = _apply_clustered_change(
            affected, staged, change_fn, rule, counts, ranges
        )
        rows = union_all([rows, *map(cluster_by_sale, passthrough_dfs)])
    else:
        rows = cluster_by_sale(change_fn(affected, staged, rule, counts))
    output = rows.withColumn("shelf", floor(spark_partition_id() / _FILES_PER_SHELF))
    partition_paths = target.write_split(
        output.sortWithinPartitions("shelf", *SALE_ORDER), "shelf"
    )
    new_paths = [*partition_paths.values()] or [target.write(rows.limit(0))]
    return target.commit([*unchanged_paths, *new_paths], base, **notes)


def _upsert_or_load(
    stored: DataFrame, staged: DataFrame, rule: MatchRule, counts: DataFrame | None
) -> DataFrame:
    return upsert(stored, staged, rule, counts) if stored.inputFiles() else staged


def _estimate_range_count(
    stored: DataFrame, staged: DataFrame, bytes_per_range: int
) -> int:
    """Estimate at least one range per core, ignoring Spark's huge default for unknown sizes."""
    spark = stored.sparkSession
    total_bytes = sum(
        size for size in map(estimated_bytes, (stored, staged)) if size < 2**50
    )
    return max(
        ceil(total_bytes / bytes_per_range), spark.sparkContext.defaultParallelism
    )


def _apply_clustered_change(
    stored: DataFrame,
    staged: DataFrame,
    change_fn: ChangeFn,
    rule: MatchRule,
    counts: DataFrame | None,
    ranges: int,
) -> DataFrame:
    """Apply ``change_fn``, using one shuffle to co-partition the inputs and cluster the output.

    Only hot keys, which must be spread across tasks, need a second shuffle for clustering.
    """
    counts = count_match_keys(stored, staged, rule) if counts is None else counts
    results = []
    if hot_keys := find_hot_match_keys(counts):
        stored, hot_stored = split_by_hot_keys(stored, "target", rule, hot_keys)
        staged, hot_staged = split_by_hot_keys(staged, "staged", rule, hot_keys)
        hot_counts = hot_keys.listed if hot_keys.complete else counts
        results.append(
            cluster_by_sale(change_fn(hot_stored, hot_staged, rule, hot_counts))
        )
    if hot_keys is None or hot_keys.complete:
        results.append(
            change_fn(
                *copartition_by_sale_range(stored, staged, rule, ranges), None
            ).drop(KEY_RANGE)
        )
    return union_all(results)


def read_merged_rows(target: VersionedTable, version: Version) -> DataFrame:
    """Read the records that :func:`merge_into` built from matching pairs in ``version``."""
    schema = StructType([*target.schema, *string_fields(["merge_action"])])
    last_write_path = re.sub(r"/shelf=\d+$", "", version.paths[-1])
    written = target.read_paths(
        (p for p in version.paths if p.startswith(last_write_path)), schema
    )
    return written.filter(col("merge_action") == MERGED).drop("merge_action")


def merge_with_sql_nulls(
    target: VersionedTable, staged: DataFrame, quarantine: VersionedTable
) -> Version:
    """Upsert with SQL NULL for missing values, so they can be filled and never match each other.

    Staged records with a NULL match column go to ``quarantine``. Since NULL matches nothing, they
    would otherwise be reinserted on every run.
    """
    staged = replace_null_placeholders(staged)
    can_match = all_not_null(*MATCH_COLUMNS)
    quarantine.replace(staged.filter(~can_match))
    return target.rewrite(
        lambda stored: upsert(
            replace_null_placeholders(stored), staged.filter(can_match)
        )
    )


def format_match_pairs(pairs: DataFrame) -> DataFrame:
    """Select the match key and each side's identifying columns from a match join for display."""
    return pairs.selectExpr(
        *(f"target_{name} AS {name}" for name in MATCH_KEYS),
        *(
            f"{side}_{name} AS {side}_{alias}"
            for alias, name in PAIR_DISPLAY_COLUMNS.items()
            for side in ("target", "staged")
        ),
    )


def diff_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count changed, with ``rows_before`` and ``rows_after``."""
    return (
        before.withColumn("is_old", lit(True))
        .unionByName(after.withColumn("is_old", lit(False)))
        .groupBy(before.columns)
        .agg(
            count_if("is_old").alias("rows_before"),
            count_if(~col("is_old")).alias("rows_after"),
        )
        .filter("rows_before != rows_after")
    )


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the record table by word match and source priority, and return it."""
    return _merge_and_read(Dataset(spark, data_dir), STRICT_RULE)


def upsert_relaxed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with numeric comparison of ids and lots, and name containment in either direction."""
    return _merge_and_read(Dataset(spark, data_dir), RELAXED_RULE)


def upsert_real_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with SQL NULL in place of the string 'null', and return the record table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.working_table()
    merge_with_sql_nulls(
        target, dataset.staging(), create_scratch_table(spark, "quarantine")
    )
    return target.read()


def upsert_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert without letting duplicate or conflicting staged records fan out stored rows."""
    dataset = Dataset(spark, data_dir)
    target = dataset.working_table()
    merge_best_into(target, dataset.staging())
    return target.read()


def delete_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every stored row that a staged record matches, and return the record table."""
    dataset = Dataset(spark, data_dir)
    target = dataset.working_table()
    delete_from(target, dataset.staging())
    return target.read()


def target_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a merge, roll it back, and return the diff between the pre- and post-merge versions."""
    dataset = Dataset(spark, data_dir)
    target = dataset.working_table()
    before = target.version()
    after = merge_into(target, dataset.staging())
    target.roll_back(before.number)
    return diff_versions(target.read(before.number), target.read(after.number))


def match_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of stored and staged records that describe the same lot."""
    dataset = Dataset(spark, data_dir)
    display_columns = [*MATCH_KEYS, *PAIR_DISPLAY_COLUMNS.values()]
    return format_match_pairs(
        match_join(
            dataset.target().select(display_columns),
            dataset.staging().select(display_columns),
        )
    )


def apply_survivorship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each matching pair into one record, resolving every column by source priority."""
    dataset = Dataset(spark, data_dir)
    return apply_survivorship_rules(
        match_join(dataset.target(), dataset.staging())
    ).drop("merge_action")


def unmatched_incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new lots to insert: staged records with no match in the record table."""
    dataset = Dataset(spark, data_dir)
    return find_unmatched_staged(dataset.target(), dataset.staging())


def _merge_and_read(dataset: Dataset, rule: MatchRule) -> DataFrame:
    target = dataset.working_table()
    merge_into(target, dataset.staging(), rule)
    return target.read()
