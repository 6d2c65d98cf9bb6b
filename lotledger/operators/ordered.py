"""Lag, lead, running maxima and running totals for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from lotledger.operators.skew import find_hot_keys, get_shuffle_parallelism
from lotledger.session import materialize


def with_window_stats(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add per-group window statistics over the ``value`` and numeric ``weight`` columns.

    Adds the lag and lead values as ``previous`` and ``following``, the maximum preceding value as
    ``peak``, the cumulative weight including the current row as ``running``, and the group's weight
    as ``total``. The grouping columns must not be NULL, and ``order_by`` must be unique within a
    group. ``df`` is evaluated more than once.
    """
    hot_keys = find_hot_keys(group_by, df)
    if hot_keys is None:
        return _apply_window(df, group_by, order_by)
    regular, skewed = hot_keys.split(df)
    return _apply_window(regular, group_by, order_by).unionByName(
        _apply_window_in_chunks(skewed, group_by, order_by)
    )


def weighted_median() -> Column:
    """Aggregate the exact weighted median of a group from window stats ordered by ``value``.

    If the total weight is even, the result is the mean of the two middle values.
    """
    low, high = (
        expr(f"min(if(running >= {position}, value, NULL))")
        for position in ("(total + 1) div 2", "total div 2 + 1")
    )
    return (low + high) / 2


def _apply_window(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "previous": lag("value").over(window),
            "following": lead("value").over(window),
            "peak": F.max("value").over(preceding_frame),
            "running": F.sum("weight").over(running_frame),
            "total": F.sum("weight").over(full_frame),
        }
    )


def _apply_window_in_chunks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the groups, apply the window per chunk, and correct for chunk boundaries."""
    partitioned = df.repartitionByRange(
        get_shuffle_parallelism(df.sparkSession), *group_by, *order_by
    )
    # Range bounds are sampled, so materialize the chunk IDs before anything depends on them.
    chunked = materialize(partitioned.withColumn("chunk", spark_partition_id()))
    chunk_keys = [*group_by, "chunk"]
    sort_key = struct(*order_by)
    summaries = chunked.groupBy(*chunk_keys).agg(
        struct(
            F.max("value").alias("largest"),
            min_by("value", sort_key).alias("first"),
            max_by("value", sort_key).alias("last"),
        ).alias("value"),
        F.sum("weight").alias("weight"),
        F.min(sort_key).alias("start"),
        F.max(sort_key).alias("end"),
    )
    # A group has at most one summary per partition, so a window over the summaries stays small.
    boundaries = _apply_window(summaries, group_by, ["chunk"]).select(
        *chunk_keys, struct("*").alias("seam")
    )
    corrected = {
        "previous": when(
            sort_key == col("seam.start"), col("seam.previous.last")
        ).otherwise(col("previous")),
        "following": when(
            sort_key == col("seam.end"), col("seam.following.first")
        ).otherwise(col("following")),
        "peak": greatest("peak", "seam.peak.largest"),
        "running": col("running") + col("seam.running") - col("seam.weight"),
        "total": col("seam.total"),
    }
    return (
        _apply_window(chunked, chunk_keys, order_by)
        .join(boundaries, chunk_keys)
        .withColumns(corrected)
        .drop("chunk", "seam")
    )
