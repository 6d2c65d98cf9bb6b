"""Jobs that validate and repair the record table in place."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from lotledger.functions.dates import parse_sale_date, real_date
from lotledger.functions.dimensions import metric_size
from lotledger.functions.text import (
    all_known,
    clean_text,
    fingerprint,
    is_known,
    lot_digits,
    all_not_null,
    normalize_integer,
    whole_number,
    word_set,
)
from lotledger.operators.components import connected_components
from lotledger.operators.frames import conform_to_schema, count_copies, evaluate_once
from lotledger.operators.matching import match_join
from lotledger.operators.skew import lookup_join
from lotledger.operators.survivorship import unpack_record_rank, record_rank
from lotledger.plans.identity import build_artist_crosswalk
from lotledger.providers import PROVIDER_NAMES
from lotledger.schema import (
    ARTIST,
    MATCH_COLUMNS,
    MATCH_KEYS,
    MATCH_TEXT_COLUMNS,
    NULL_PLACEHOLDER,
    PROVIDER_ID,
    RECORD_COLUMNS,
)
from lotledger.session import materialize
from lotledger.sources.dataset import TARGET, Dataset
from lotledger.sources.tables import VersionedTable, store


def violations(records: DataFrame) -> DataFrame:
    """Return one row per record and column that fails a format check required for matching.

    Fails fast if the table is missing a column declared in the schema.
    """
    artist = col(ARTIST)
    sale_date = col("sale_date")
    checks = {
        "record_source": col("record_source").isin(*PROVIDER_NAMES),
        ARTIST: (artist == NULL_PLACEHOLDER)
        | (whole_number(artist).cast("string") == artist),
        "lot": col("lot").rlike(r"\A[0-9]*\z"),
        "sale_date": (sale_date == NULL_PLACEHOLDER) | real_date(sale_date).isNotNull(),
        **{name: col(name).isNotNull() for name in MATCH_TEXT_COLUMNS},
    }
    failures = (
        when(is_valid, None).otherwise(
            struct(lit(name).alias("column_name"), col(name).alias("bad_value"))
        )
        for name, is_valid in checks.items()
    )
    check_results = conform_to_schema(records).select(
        *MATCH_KEYS, inline(array(*failures))
    )
    return check_results.filter(col("column_name").isNotNull())


def repaired(records: DataFrame) -> DataFrame:
    """Apply ingest normalization to each record and flag modified rows as ``changed``."""
    unconverted_size = when(col("converted_dimension").isNull(), col("dimension"))
    parsed = evaluate_once(records, "size", metric_size(clean_text(unconverted_size)))
    parsed = evaluate_once(parsed, "day", parse_sale_date(clean_text("sale_date")))
    updates = {
        name: expr(f"coalesce({name}, '{NULL_PLACEHOLDER}')") for name in RECORD_COLUMNS
    }
    updates["lot"] = lot_digits("lot")
    updates["sale_date"] = coalesce(col("day").cast("string"), updates["sale_date"])
    updates["converted_dimension"] = coalesce("converted_dimension", "size")
    record = struct(*RECORD_COLUMNS)
    return (
        parsed.withColumn("before", record)
        .withColumns(updates)
        .select(*RECORD_COLUMNS, (record != col("before")).alias("changed"))
    )


def with_plain_artist_ids(records: DataFrame) -> DataFrame:
    """Normalize artist ids to integer strings and flag modified rows as ``changed``.

    '00518' and '518.0' become '518'. A non-numeric id, such as 'pending', is replaced by the id
    with a strict majority among numeric-id rows with the same provider id, if one exists.
    """
    parsed = evaluate_once(records, "number", normalize_integer(ARTIST))
    numeric_records = parsed.filter("number IS NOT NULL")
    majority_ids = (
        build_artist_crosswalk(numeric_records.withColumn(ARTIST, col("number")))
        .filter("2 * supporting_rows > total_rows")
        .select(*PROVIDER_ID, col(ARTIST).alias("number"))
    )
    imputed = lookup_join(
        parsed.filter("number IS NULL").drop("number"), majority_ids, PROVIDER_ID
    )
    artist_id = coalesce("number", ARTIST)
    return (
        numeric_records.unionByName(imputed)
        .withColumns({"changed": ~artist_id.eqNullSafe(col(ARTIST)), ARTIST: artist_id})
        .drop("number")
    )


def repair_table(
    target: VersionedTable, repair_fn: Callable[[DataFrame], DataFrame] = repaired
) -> DataFrame:
    """Rewrite the table with ``repair_fn`` applied and return the rows it flags as changed."""
    snapshot = target.version()
    folders = target.write_split(
        repair_fn(target.read_paths(snapshot.paths)), "changed"
    )
    target.commit(folders.values(), snapshot)
    return target.read_paths(folders.of("true"))


def compact(target: VersionedTable) -> DataFrame:
    """Remove exact duplicates from the table and return each record with its ``copies`` count."""
    snapshot = target.version()
    record_counts = count_copies(target.read_paths(snapshot.paths))
    return target.read_paths(
        target.replace(record_counts, snapshot).paths, record_counts.schema
    )


def deduplicate_matches(records: DataFrame) -> DataFrame:
    """Keep the top-ranked record per connected component of matches, with a ``records`` count.

    Records with equal keys and word sets share a graph node, so duplicates and formatting variants
    add no edges. Records are ranked by source priority, then by number of non-missing values.
    """
    is_matchable = all_known(*MATCH_KEYS) & all_not_null(*MATCH_TEXT_COLUMNS)
    matchable = records.filter(is_matchable)
    unmatchable = records.filter(~is_matchable)
    node_key = [
        *MATCH_KEYS,
        *(array_join(word_set(name), " ") for name in MATCH_TEXT_COLUMNS),
    ]

    nodes = materialize(matchable.select(*node_key).toDF(*MATCH_COLUMNS).distinct())
    src_cols, dst_cols = (
        [f"{side}_{name}" for name in MATCH_COLUMNS] for side in ("target", "staged")
    )
    edges = match_join(nodes, nodes).filter(array(*src_cols) != array(*dst_cols))
    labels = connected_components(
        edges.select(fingerprint(*src_cols), fingerprint(*dst_cols))
    )

    completeness = reduce(
        operator.add, (is_known(name).cast("int") for name in RECORD_COLUMNS)
    )
    return (
        matchable.groupBy(fingerprint(*node_key).alias("node"))
        .agg(
            F.min(record_rank(-completeness)).alias("best"), count("*").alias("records")
        )
        .join(labels, "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(F.min("best").alias("best"), F.sum("records").alias("records"))
        .select(*unpack_record_rank("best"), "records")
        .unionByName(unmatchable.withColumn("records", lit(1)))
    )


def deduplicate_table(target: VersionedTable) -> DataFrame:
    """Rewrite the table with one record per match cluster and return them with cluster sizes."""
    snapshot = target.version()
    deduplicated = deduplicate_matches(target.read_paths(snapshot.paths))
    return target.read_paths(
        target.replace(deduplicated, snapshot).paths, deduplicated.schema
    )


def validate_target_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored values that break matching to a report table and return them."""
    raw_records = spark.read.parquet(Dataset(spark, data_dir).path(TARGET))
    return store(violations(raw_records), "violations")


def repair_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize stored rows that bypassed ingestion and return the changed rows."""
    return repair_table(Dataset(spark, data_dir).working_table())


def repair_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize or impute unmatchable artist ids and return the changed rows."""
    return repair_table(Dataset(spark, data_dir).working_table(), with_plain_artist_ids)


def compact_target_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates left by reruns and return each record with its original count."""
    return compact(Dataset(spark, data_dir).working_table())


def consolidate_duplicate_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored records of the same lot that the one-way merge did not combine."""
    return deduplicate_table(Dataset(spark, data_dir).working_table())
