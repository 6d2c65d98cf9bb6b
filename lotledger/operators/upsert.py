"""Upserts as pure functions that take a target and staged records and return the updated target."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from lotledger.operators.matching import (
    STRICT_RULE,
    MatchRule,
    match_join,
    find_unmatched_staged,
)
from lotledger.operators.skew import lookup_join
from lotledger.operators.survivorship import (
    INSERTED,
    unpack_record_rank,
    record_rank,
    apply_survivorship_rules,
)
from lotledger.schema import NULL_PLACEHOLDER, RECORD_COLUMNS


def upsert(
    target: DataFrame,
    staged: DataFrame,
    rule: MatchRule = STRICT_RULE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the unmatched rows of both sides and one merged record per matching pair.

    One full outer join handles update, delete and insert, shuffling each side once. Nothing is
    deduplicated: m target rows matching n staged rows produce m x n rows. Adds ``merge_action``.
    """
    return apply_survivorship_rules(
        match_join(target, staged, "full", rule, counts=counts)
    )


def upsert_best_match(
    target: DataFrame, staged: DataFrame, rule: MatchRule = STRICT_RULE
) -> DataFrame:
    """Upsert by merging each target row with only its best match, so target rows never fan out.

    Unmatched staged rows are deduplicated and inserted.
    """
    new_rows = find_unmatched_staged(target, staged, rule).distinct()
    return merge_best_records(
        target, find_best_matches(target, staged, record_rank(), rule), new_rows, rule
    )


def find_best_matches(
    target: DataFrame, staged: DataFrame, rank: Column, rule: MatchRule = STRICT_RULE
) -> DataFrame:
    """Return the lowest matching ``rank`` as ``best``, grouped by the target's match columns.

    For hot keys, both sides are deduplicated on their match columns before the join, which
    avoids producing every pair of rows.
    """

    def deduplicate(df: DataFrame, side: str) -> DataFrame:
        if side == "target":
            return df.distinct()
        group_cols = df.drop("staged_best").columns
        return df.groupBy(group_cols).agg(F.min("staged_best").alias("staged_best"))

    match_cols = rule.keys + rule.texts
    candidates = staged.select(*match_cols, rank.alias("best"))
    return (
        match_join(
            target.select(*match_cols), candidates, rule=rule, shrink=deduplicate
        )
        .groupBy(*(col(f"target_{name}").alias(name) for name in match_cols))
        .agg(F.min("staged_best").alias("best"))
    )


def merge_best_records(
    target: DataFrame,
    best_matches: DataFrame,
    new_rows: DataFrame,
    rule: MatchRule = STRICT_RULE,
) -> DataFrame:
    """Merge at most one staged record into each target row, and insert ``new_rows``.

    ``best_matches`` holds that record in the record rank struct ``best``. Its other columns are
    the join keys that identify the target rows to update.
    """
    joined = join_best_records(
        target.withColumn("in_target", lit(True)), best_matches, rule
    )
    inserted = new_rows.select(lit(INSERTED).alias("merge_action"), *RECORD_COLUMNS)
    return apply_survivorship_rules(joined).unionByName(inserted)


def join_best_records(
    lots: DataFrame, best_matches: DataFrame, rule: MatchRule
) -> DataFrame:
    """Left-join ``lots``, which must have ``in_target``, to best matches in match join format."""
    join_keys = [name for name in best_matches.columns if name != "best"]
    if rule.ranges:
        joined = rule.place(lots).join(best_matches, join_keys, "left")
    else:
        joined = lookup_join(lots, best_matches, join_keys)
    return joined.select(
        *(col(name).alias(f"target_{name}") for name in RECORD_COLUMNS),
        *unpack_record_rank("best", "staged_"),
        "in_target",
        when(col("best").isNotNull(), True).alias("in_staged"),
    )


def replace_null_placeholders(records: DataFrame) -> DataFrame:
    """Replace the string 'null' and empty lot values with SQL NULL."""
    cleaned = records.selectExpr(
        *(f"nullif({name}, '{NULL_PLACEHOLDER}') AS {name}" for name in RECORD_COLUMNS)
    )
    return cleaned.withColumn("lot", nullif("lot", lit("")))
