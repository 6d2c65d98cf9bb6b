"""DataFrame utilities shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, explode
from pyspark.sql.types import StructType

from lotledger.schema import RECORD_SCHEMA, require_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(rows: DataFrame, schema: StructType = RECORD_SCHEMA) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``. Fails if a column is missing."""
    require_columns(rows.columns, schema)
    return rows.to(schema)


def prefix_columns(rows: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column name not listed in ``keep``."""
    return rows.toDF(
        *(name if name in keep else prefix + name for name in rows.columns)
    )


def count_copies(rows: DataFrame, *columns: str) -> DataFrame:
    """Group by ``columns`` (all by default) and return each group's row count as ``copies``."""
    return rows.groupBy(*(columns or rows.columns)).agg(count("*").alias("copies"))


def evaluate_once(rows: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Set a column from an expensive expression so that downstream filters don't recompute it.

    Predicate pushdown through a projection inlines the expression once per reference. Spark cannot
    push such a filter through a generator, so a single-element explode acts as a barrier.
    """
    return rows.withColumn(col_name, expr).withColumn(
        col_name, explode(array(col_name))
    )


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame if it has fewer partitions than the cluster has cores.

    Use before expensive per-row work. Inputs with enough partitions are returned without a shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is the file size for a plain scan."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
