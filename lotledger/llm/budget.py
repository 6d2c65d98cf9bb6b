"""Select the most frequently used rows to broadcast, checking a size budget up front."""

from itertools import accumulate, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log2, pmod

_BUCKETS_PER_TIER = 256


def build_budget_filter(
    df: DataFrame, count_col: str, hash_col: str, size: Column, budget: int
) -> tuple[Column, int]:
    """Return a predicate for the most frequent rows that fit ``budget``, and their total ``size``.

    Rows are bucketed by floor(log2(``count_col``)), then by ``hash_col``. Only the exact bucket
    totals (at most 16,384) are collected, which avoids a global sort of the rows.
    """
    bucket = floor(log2(count_col)) * _BUCKETS_PER_TIER + pmod(
        hash_col, _BUCKETS_PER_TIER
    )
    bucket_sizes = sorted(df.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True)
    running_totals = list(
        takewhile(lambda total: total <= budget, accumulate(n for _, n in bucket_sizes))
    )
    if not running_totals:
        return lit(False), 0
    return bucket >= bucket_sizes[len(running_totals) - 1][0], running_totals[-1]
