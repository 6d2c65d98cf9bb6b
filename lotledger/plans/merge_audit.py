"""Audit reports on how a merge affects the record table."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when
from pyspark.sql.types import StructType

from lotledger.functions.dates import utc_day
from lotledger.functions.text import is_known
from lotledger.operators.frames import count_copies, union_all, ensure_min_partitions
from lotledger.operators.matching import (
    MatchRule,
    find_unmatched_staged,
    weighted_match_join,
)
from lotledger.operators.normalize import normalize_messages
from lotledger.operators.skew import replicate_rows
from lotledger.operators.survivorship import merge_action, merged_value
from lotledger.schema import MATCH_COLUMNS, MATCH_KEYS, RECORD_COLUMNS, string_fields
from lotledger.session import materialize
from lotledger.sources.dataset import Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table

CHANGE_SCHEMA = StructType(
    string_fields([*MATCH_KEYS, "column_name", "old_value", "new_value"])
)

_LOT_AND_PRICE_RULE = MatchRule(keys=(*MATCH_KEYS, "realized_price"))


def count_planned_actions(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Count the rows a merge would keep, merge and insert, by target and staged source."""
    columns = ["record_source", *MATCH_COLUMNS]
    return (
        weighted_match_join(target.select(columns), staged.select(columns), "full")
        .groupBy(
            merge_action(),
            col("target_record_source").alias("target_source"),
            col("staged_record_source").alias("staged_source"),
        )
        .agg(F.sum("weight").alias("row_count"))
    )


def find_changed_values(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the target values a merge changes. Each row represents ``weight`` matched pairs."""
    keys = [col(f"target_{name}").alias(name) for name in MATCH_KEYS]
    return (
        weighted_match_join(target, staged)
        .select(*keys, _unpivot_record_columns(), "weight")
        .filter("old_value IS DISTINCT FROM new_value")
        .drop("staged_value")
    )


def log_changes(
    target: DataFrame, staged: DataFrame, change_log: VersionedTable
) -> None:
    """Append one change log row per matched pair and column that the merge changes.

    Large groups of duplicates are compared once and replicated only if a value changes.
    """
    changes = find_changed_values(target, staged)
    folders = change_log.write_split(
        changes.withColumn("single", col("weight") == 1), "single"
    )
    replicated_folders = [
        change_log.write(
            replicate_rows(change_log.read_paths([folder], changes.schema), "weight")
        )
        for folder in folders.of("false")
    ]
    change_log.append([*folders.of("true"), *replicated_folders])


def count_column_changes(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Count, per column, the pairs where a known value is filled, lost, replaced or ignored."""
    has_old, has_new, has_staged = map(
        is_known, ("old_value", "new_value", "staged_value")
    )
    change_conditions = {
        "filled": ~has_old & has_new,
        "lost": has_old & ~has_new,
        "replaced": has_old & has_new & (col("old_value") != col("new_value")),
        "ignored": ~has_old & ~has_new & has_staged,
    }
    values = weighted_match_join(target, staged).select(
        "weight", _unpivot_record_columns()
    )
    # Add a NULL-weight row per column so that every column is reported even if nothing matches.
    placeholder_rows = target.sparkSession.range(1).select(
        explode(lit(list(RECORD_COLUMNS))).alias("column_name")
    )
    return (
        union_all([values, placeholder_rows])
        .groupBy("column_name")
        .agg(
            *(
                F.sum(when(condition, col("weight")).otherwise(0)).alias(name)
                for name, condition in change_conditions.items()
            )
        )
    )


def compute_target_lag(target: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count delivered records missing or priced differently in the target, by UTC day and source.

    Both checks are anti-joins, one with the realized price as an extra join key, so no matched
    pairs are generated.
    """
    with_msg_day = delivered.withColumn("msg_day", utc_day("msg_time"))
    records = materialize(
        count_copies(
            with_msg_day, "msg_day", "record_source", "realized_price", *MATCH_COLUMNS
        )
    )
    has_price = is_known("realized_price")
    findings = {
        "delivered": records,
        "no_lot": find_unmatched_staged(target, records),
        "no_result": find_unmatched_staged(
            target, records.filter(has_price), _LOT_AND_PRICE_RULE
        ),
    }

    def count_records(finding: str, condition: Column | bool = True) -> Column:
        predicate = (col("finding") == finding) & condition
        return F.sum(when(predicate, col("copies")).otherwise(0))

    return (
        union_all(df.withColumn("finding", lit(name)) for name, df in findings.items())
        .groupBy("msg_day", "record_source")
        .agg(
            count_records("delivered").alias("records"),
            count_records("no_lot").alias("missing"),
            (count_records("no_result") - count_records("no_lot", has_price)).alias(
                "price_differs"
            ),
        )
    )


@cache
def _unpivot_record_columns() -> Column:
    """Unpivot a matched pair into one row per record column with its old, new and staged values."""
    columns = (
        struct(
            lit(name).alias("column_name"),
            col(f"target_{name}").alias("old_value"),
            merged_value(name).alias("new_value"),
            col(f"staged_{name}").alias("staged_value"),
        )
        for name in RECORD_COLUMNS
    )
    return inline(array(*columns))


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the planned merge actions for staging by source, without modifying any table."""
    dataset = Dataset(spark, data_dir)
    return count_planned_actions(dataset.target(), dataset.staging())


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a change log of every target value that merging staging changes."""
    dataset = Dataset(spark, data_dir)
    change_log = create_scratch_table(spark, "change_log", CHANGE_SCHEMA)
    log_changes(dataset.target(), dataset.staging(), change_log)
    return change_log.read()


def merge_value_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often source priority fills, loses, replaces or ignores values in each column."""
    dataset = Dataset(spark, data_dir)
    return count_column_changes(dataset.target(), dataset.staging())


def reconcile_topic_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far the record table lags behind the topic, by day and provider."""
    dataset = Dataset(spark, data_dir)
    return compute_target_lag(
        dataset.target(), normalize_messages(ensure_min_partitions(dataset.messages()))
    )
