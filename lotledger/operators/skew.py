"""Skew-aware equi-joins that stay balanced when a few keys hold most of the rows.

Adaptive query execution splits a skewed partition by input size, and only for some join types. It
does not help a full outer join, or a key whose modest inputs multiply into a huge output. These
joins first count rows per key in a lightweight pass with map-side aggregation. Without hot keys
they run as regular joins. Otherwise only the hot keys are salted into numbered buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from lotledger.session import materialize
from lotledger.settings import (
    MAX_LISTED_KEYS,
    MAX_PAIRS_PER_KEY,
    MAX_ROWS_PER_KEY,
    setting,
)

# Use more buckets than tasks, so the load evens out when several hash to the same task.
_SALT_BUCKETS_PER_TASK = 4
# The rows of a mildly skewed key are replicated to at most this many salt buckets.
_MILD_SKEW_THRESHOLD = 32


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that would overload a task, as a list small enough to broadcast.

    If there are too many, only the hottest are listed and ``complete`` is false. The skew is
    ``mild`` if no key exceeds the row limit, each needs few salt buckets, and together they need
    only a few per core. ``rows`` is their total row count, if known.
    """

    keys: Sequence[str]
    listed: DataFrame
    complete: bool
    mild: bool = False
    rows: int | None = None

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key is known not to be hot, and all other rows."""
        if not self.complete:
            return df.filter(lit(False)), df
        hot_hashes = broadcast(self.listed.select("key_hash"))
        is_hot = xxhash64(*self.keys) == col("key_hash")
        return df.join(hot_hashes, is_hot, "left_anti"), df.join(
            hot_hashes, is_hot, "left_semi"
        )

    def salt(self, df: DataFrame, buckets: Column) -> DataFrame:
        """Replicate hot-key rows to each bucket in the ``buckets`` array. Other rows get bucket 0.

        ``buckets`` may reference the listed counts for the row's key. The bucket is added as ``salt``.
        """
        is_hot = xxhash64(*self.keys) == col("key_hash")
        bucket = explode(
            when(col("key_hash").isNull(), array(lit(0))).otherwise(buckets)
        )
        return (
            df.join(broadcast(self.listed), is_hot, "left")
            .select(*df.columns, bucket.alias("salt"))
            # Pin the partition count, or small inputs with a large output would coalesce into one task.
            .repartition(get_shuffle_parallelism(df.sparkSession), *self.keys, "salt")
            .hint("merge")
        )


def find_hot_keys(
    keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
) -> HotKeys | None:
    """Find the keys with too many rows or left-right row pairs. Return None if there are none."""
    return hot_keys_from_counts(keys, count_keys(keys, left, right))


def count_keys(
    keys: Sequence[str],
    left: DataFrame,
    right: DataFrame | None = None,
    gather: Sequence[str] = (),
) -> DataFrame:
    """Compute ``left_rows``, ``right_rows`` and ``load`` for each ``key_hash``.

    The load is the larger of the row count and pair count, each relative to its limit. Each left
    column in ``gather`` is collected into a set, and must have low cardinality per key.
    """
    spark = left.sparkSession
    key_hash = xxhash64(*keys).alias("key_hash")
    tagged_keys = left.select(key_hash, lit(True).alias("is_left"), *gather)
    if right is not None:
        right_keys = right.select(key_hash, lit(False).alias("is_left"))
        tagged_keys = tagged_keys.unionByName(right_keys, allowMissingColumns=True)
    max_rows = setting(spark, MAX_ROWS_PER_KEY)
    max_pairs = setting(spark, MAX_PAIRS_PER_KEY)
    return (
        tagged_keys.groupBy("key_hash")
        .agg(
            expr("double(count_if(is_left)) AS left_rows"),
            expr("double(count_if(NOT is_left)) AS right_rows"),
            *(collect_set(name).alias(name) for name in gather),
        )
        .selectExpr(
            "*",
            f"greatest((left_rows + right_rows) / {max_rows},"
            f" left_rows * right_rows / {max_pairs}) AS load",
        )
    )


def hot_keys_from_counts(keys: Sequence[str], counts: DataFrame) -> HotKeys | None:
    """Return the hot keys in the output of :func:`count_keys`, or None if there are none."""
    spark = counts.sparkSession
    hot_counts = counts.filter("load > 1").select(
        "key_hash", "left_rows", "right_rows", "load"
    )
    max_keys = setting(spark, MAX_LISTED_KEYS)
    # A broadcast would collect the keys anyway, and collecting them shows if they exceed the limit.
    collected = hot_counts.limit(max_keys + 1).toArrow()
    if collected.num_rows == 0:
        return None
    if collected.num_rows > max_keys:
        # Fewer than n keys can each carry more than 1/n of the total load.
        is_hottest = col("load") > hot_counts.agg(F.sum("load")).scalar() / max_keys
        return HotKeys(keys, materialize(hot_counts.filter(is_hottest)), complete=False)
    _, left_rows, right_rows, load = (column.to_numpy() for column in collected.columns)
    is_mild = bool(
        (left_rows + right_rows).max() <= setting(spark, MAX_ROWS_PER_KEY)
        and load.max() <= _MILD_SKEW_THRESHOLD
        and load.sum() <= _SALT_BUCKETS_PER_TASK * spark.sparkContext.defaultParallelism
    )
    row_count = int(left_rows.sum() + right_rows.sum())
    return HotKeys(
        keys,
        spark.createDataFrame(collected),
        complete=True,
        mild=is_mild,
        rows=row_count,
    )


def grid_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, spreading each hot key's pairs over a grid of salt buckets.

    Each left row is replicated across one grid row and each right row down one grid column, so
    every pair is produced exactly once.
    """
    hot_keys = find_hot_keys(keys, left, right)
    if hot_keys is None:
        # Prevent a broadcast: inputs are often exploded, which Spark's size estimates miss.
        return left.join(right.hint("merge"), list(keys))
    num_buckets = _salt_bucket_count(left.sparkSession)
    ideal_height = sqrt(num_buckets * col("left_rows") / greatest("right_rows", lit(1)))
    height = least(num_buckets, greatest(ceil(ideal_height), lit(1)))
    width = ceil(num_buckets / height)
    row_start = _deterministic_salt(left, height) * width
    grid_row = sequence(row_start, row_start + width - 1)
    grid_col = sequence(_deterministic_salt(right, width), height * width - 1, width)
    return (
        hot_keys.salt(left, grid_row)
        .join(hot_keys.salt(right, grid_col), [*keys, "salt"])
        .drop("salt")
    )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` that has one row per key.

    ``how`` is inner, left, left_semi or left_anti. ``at_most`` is an optional upper bound on the
    row count of ``df``; if it is small enough, skew detection is skipped.
    """
    max_rows = setting(df.sparkSession, MAX_ROWS_PER_KEY)
    skip_skew_check = at_most is not None and at_most <= max_rows
    hot_keys = None if skip_skew_check else find_hot_keys(keys, df)
    if hot_keys is None:
        return df.join(table, list(keys), how)
    return salted_join(df, table, hot_keys, lit(True), how)


def equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], condition: Column, how: str
) -> DataFrame:
    """Join on equal ``keys`` and an extra condition, keeping the left side's key columns."""
    right_aliases = {key: f"right_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in right_aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*right_aliases.values())


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, condition: Column, how: str
) -> DataFrame:
    """Run an :func:`equi_join` that salts a hot key's left rows and replicates its right rows.

    One bucket cannot tell whether a right row has a match in another. A full outer join therefore
    adds mirrored buckets with negative salts, which contribute only the unmatched right rows.
    """
    num_buckets = _salt_bucket_count(left.sparkSession)
    left_salts = array(_deterministic_salt(left, num_buckets) + 1)
    right_salts = sequence(lit(1), num_buckets)
    if how == "full":
        left_salts = concat(left_salts, sequence(-num_buckets, lit(-1)))
        right_salts = concat(
            right_salts, array(-_deterministic_salt(right, num_buckets) - 1)
        )
    left = hot_keys.salt(left, left_salts)
    right = hot_keys.salt(right, right_salts).withColumn("is_copy", col("salt") > 0)
    joined = equi_join(left, right, [*hot_keys.keys, "salt"], condition, how)
    if how == "full":
        joined = joined.filter("if(salt IS NULL, NOT is_copy, salt >= 0)")
    return joined.drop("salt", "is_copy")


def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, spreading large counts across tasks."""
    count = col(count_col)
    chunk_size = lit(setting(df.sparkSession, MAX_ROWS_PER_KEY))
    chunks = df.withColumn("done", explode(sequence(lit(0), count - 1, chunk_size)))
    return (
        chunks.repartition(get_shuffle_parallelism(df.sparkSession), *chunks.columns)
        .withColumn(
            "copy", explode(sequence(lit(1), least(chunk_size, count - col("done"))))
        )
        .drop(count_col, "done", "copy")
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the task count for skewed work: the shuffle partitions, but at least one per core."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def _salt_bucket_count(spark: SparkSession) -> Column:
    return ceil(
        least(col("load"), lit(_SALT_BUCKETS_PER_TASK * get_shuffle_parallelism(spark)))
    )


def _deterministic_salt(df: DataFrame, num_buckets: Column) -> Column:
    """Return a salt in the range [0, ``num_buckets``) for each row.

    The salt is independent of row order, so a retried task assigns the same salts as the failed
    attempt. Hashing the partition ID spreads out exact duplicates.
    """
    return pmod(xxhash64(spark_partition_id(), *df.columns), num_buckets)
