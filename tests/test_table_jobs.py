"""Tests for the table contents and file layout that write jobs produce."""

import re

import pytest
from pyspark.sql.functions import lit

from lotledger.operators import matching
from lotledger.operators.frames import union_all
from lotledger.operators.matching import RELAXED_RULE
from lotledger.plans import ingest, maintenance, merge
from lotledger.plans.market import publish
from lotledger.plans.merge import merge_into, merge_with_sql_nulls, read_merged_rows
from lotledger.schema import HOUSE, MESSAGE_SCHEMA, QUARANTINE_SCHEMA
from lotledger.settings import MAX_LISTED_KEYS, SMALL_FILE_BYTES, settings
from lotledger.sources.dataset import Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table
from tests import plain
from tests.support import (
    to_multiset,
    frame,
    make_message,
    payload,
    get_physical_plan,
    record,
)


@pytest.fixture
def target(spark, odd_dir):
    return Dataset(spark, odd_dir).working_table()


@pytest.fixture
def table_of_many_files(spark, tmp_path):
    """Create a table of lots 0 to 39, one file per lot, at a path that needs URL encoding."""
    table = VersionedTable(spark, str(tmp_path / "100% of the lots"))
    stored_df = frame(spark, [record(lot=str(lot)) for lot in range(40)])
    stored_df.write.option("maxRecordsPerFile", 1).parquet(
        f"{table.folder.path}/export"
    )
    table.adopt(f"{table.folder.path}/export")
    return table


@pytest.mark.parametrize("max_listed", ["1000", "2"])
def test_merge_rewrites_only_files_with_staged_keys(
    spark, table_of_many_files, max_listed
):
    table = table_of_many_files
    expected = [record(lot=str(lot)) for lot in range(40)]
    batches = [
        [
            record(lot="3", title="new"),
            record(lot="5", **{HOUSE: "Other"}),
            record(lot="99"),
        ],
        [record(lot="99", title="newer"), record(lot="8"), record(lot=None)],
    ]
    for staged, untouched_file_count in zip(batches, (38, 37)):
        with settings(spark, {SMALL_FILE_BYTES: "0", MAX_LISTED_KEYS: max_listed}):
            version = merge_into(table, frame(spark, staged))
        expected = plain.upsert(expected, staged)
        assert to_multiset(table.read()) == to_multiset(expected)
        assert sum("/export/" in path for path in version.paths) == untouched_file_count
    assert to_multiset(read_merged_rows(table, version)) == to_multiset(staged[:2])


def test_merge_selects_files_using_match_rule_keys(spark, table_of_many_files):
    staged_df = frame(spark, [record(lot="003", title="new")])
    with settings(spark, {SMALL_FILE_BYTES: "0"}):
        version = merge_into(table_of_many_files, staged_df, RELAXED_RULE)
    assert to_multiset(read_merged_rows(table_of_many_files, version)) == to_multiset(
        [record(lot="3", title="new")]
    )


def test_best_match_merge_does_not_rewrite_unmatched_files(spark, table_of_many_files):
    best_match = record(lot="3", title="a")
    new_record = record(lot="99")
    staged_df = frame(
        spark, [record(lot="3", title="b"), best_match, new_record, new_record]
    )
    with settings(spark, {SMALL_FILE_BYTES: "0"}):
        version = merge.merge_best_into(table_of_many_files, staged_df)
    assert sum("/export/" in path for path in version.paths) == 39
    unchanged = [record(lot=str(lot)) for lot in range(40) if lot != 3]
    assert to_multiset(table_of_many_files.read()) == to_multiset(
        [*unchanged, best_match, new_record]
    )


def test_merge_compacts_small_files(spark, table_of_many_files):
    table = table_of_many_files
    assert len(merge_into(table, frame(spark, [])).paths) == 1
    assert to_multiset(table.read()) == to_multiset(table.read(1))


def make_lots_for_sale_days(spark, days: range):
    """Generate 100 lots per sale day, with days given as offsets from 2020-01-01."""
    lots_df = spark.range(100 * days.start, 100 * days.stop).selectExpr(
        "string(id % 100) AS lot",
        "string(date_add(DATE'2020-01-01', int(id DIV 100))) AS sale_date",
        "string(id) AS title",
    )
    defaults = {
        name: lit(value)
        for name, value in record().items()
        if name not in lots_df.columns
    }
    return lots_df.withColumns(defaults).select(*record())


def test_merge_and_delete_prune_files_by_sale_date(spark, monkeypatch):
    layout_conf = {
        SMALL_FILE_BYTES: "0",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(merge, "_FILES_PER_SHELF", 4)
    placeholders = {"lot": lit(""), "sale_date": lit("null")}
    undated_df = make_lots_for_sale_days(spark, range(200, 300)).withColumns(
        placeholders
    )
    table = create_scratch_table(spark, "target")
    with settings(spark, layout_conf):
        merge_into(table, make_lots_for_sale_days(spark, range(200)).union(undated_df))
    initial_files = set(table.read().inputFiles())
    rows_per_file = table.read().groupBy("_metadata.file_path").count().collect()
    assert (len(initial_files), len(table.version().paths)) == (64, 16)
    assert max(row["count"] for row in rows_per_file) < 2 * 30_000 / 64

    scanned_dfs = []
    original_count_keys = matching.count_keys
    monkeypatch.setattr(
        matching,
        "count_keys",
        lambda *args: scanned_dfs.append(args[1]) or original_count_keys(*args),
    )
    sold_df = make_lots_for_sale_days(spark, range(50, 54)).withColumn(
        "realized_price", lit("US$900")
    )
    with settings(spark, {SMALL_FILE_BYTES: "0"}):
        assert to_multiset(
            read_merged_rows(table, merge_into(table, sold_df))
        ) == to_multiset(sold_df)
        merge.delete_from(table, make_lots_for_sale_days(spark, range(120, 123)))

    assert len(initial_files & set(table.read().inputFiles())) >= 58
    assert len(table.version().paths) < 30
    assert len(scanned_dfs) == 2
    assert all(
        re.search(r"PushedFilters:.*In\(sale_date", get_physical_plan(df))
        for df in scanned_dfs
    )
    unchanged_dfs = (
        make_lots_for_sale_days(spark, range(*bounds))
        for bounds in ((0, 50), (54, 120), (123, 200))
    )
    assert to_multiset(table.read()) == to_multiset(
        union_all([*unchanged_dfs, sold_df, undated_df])
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_quarantine_replay_is_idempotent(spark, monkeypatch, stopped):
    quarantine = create_scratch_table(spark, "quarantine", QUARANTINE_SCHEMA)
    staging = create_scratch_table(spark, "staging", ingest.RECOVERED_SCHEMA)

    def quarantine_messages(*messages: dict) -> None:
        rejected_df = ingest.bad_messages(frame(spark, messages, MESSAGE_SCHEMA))
        quarantine.append([quarantine.write(rejected_df)])

    quarantine_messages(
        make_message(1, payload(sale_date="soon")), make_message(2, "{")
    )
    with monkeypatch.context() as patch:
        if stopped:
            patch.setattr(quarantine, "replace", lambda *_: None)
        ingest.recover_quarantined(quarantine, staging)
    quarantine_messages(make_message(3, payload(sale_date="later")))
    for _ in range(2):
        ingest.recover_quarantined(quarantine, staging)
        assert to_multiset(staging.read().select("msg_id")) == to_multiset([(1,), (3,)])
        assert to_multiset(quarantine.read().select("msg_id")) == to_multiset([(2,)])


def test_repair_preserves_row_count_and_is_idempotent(target):
    assert not maintenance.repair_table(target).isEmpty()
    assert target.read().dropna().count() == target.read(1).count()
    assert maintenance.repair_table(target).isEmpty()
    assert to_multiset(target.read(3)) == to_multiset(target.read(2))


def test_artist_ids_are_normalized_or_backfilled_from_clear_majority(spark):
    cases = [
        ("a", "00518", "518"),
        ("a", " 518.0", "518"),
        ("a", "9", "9"),
        ("a", "pending", "518"),
        ("a", None, "518"),
        ("tied", "1", "1"),
        ("tied", "000", "0"),
        ("tied", "null", "null"),
        ("null", "2", "2"),
        ("null", None, None),
    ]
    before, after = (
        [
            record(source_artist_id=case[0], artfacts_artist_id=case[index])
            for case in cases
        ]
        for index in (1, 2)
    )
    target = create_scratch_table(spark, "target")
    target.replace(frame(spark, before))

    changed_df = maintenance.repair_table(target, maintenance.with_plain_artist_ids)

    assert to_multiset(target.read()) == to_multiset(after)
    assert to_multiset(changed_df) == to_multiset(
        new for old, new in zip(before, after) if old != new
    )


def test_compaction_removes_exact_duplicates(target):
    maintenance.compact(target)
    assert to_multiset(target.read()) == to_multiset(set(to_multiset(target.read(1))))


def test_deduplication_groups_transitive_matches(spark):
    # Adjacent names match by word containment, but the first and last share no word.
    names = [
        f"w{n // 2}" if n % 2 == 0 else f"w{n // 2} w{n // 2 + 1}" for n in range(41)
    ]
    best_record = record(record_source="artsy", **{HOUSE: names[-1]})
    unmatched = [record(lot=""), record(lot="")]
    target = create_scratch_table(spark, "target")
    target.replace(
        frame(
            spark,
            [*(record(**{HOUSE: name}) for name in names), best_record, *unmatched],
        )
    )

    group_counts_df = maintenance.deduplicate_table(target)

    assert to_multiset(target.read()) == to_multiset([best_record, *unmatched])
    assert sorted(row.records for row in group_counts_df.collect()) == [1, 1, 42]


def test_validation_raises_on_missing_columns(spark):
    with pytest.raises(ValueError, match="location"):
        maintenance.violations(frame(spark, [record()]).drop("location"))


def test_merge_with_sql_nulls_fills_missing_values_and_quarantines_null_keys(spark):
    target = create_scratch_table(spark, "target")
    quarantine = create_scratch_table(spark, "quarantine")
    target.replace(frame(spark, [record(record_source="artsy")]))
    staged_df = frame(spark, [record(medium="oil"), record(lot="", title="unnumbered")])

    merge_with_sql_nulls(target, staged_df, quarantine)

    assert to_multiset(
        target.read().select("record_source", "medium", "title")
    ) == to_multiset([("artsy", "oil", None)])
    assert to_multiset(quarantine.read().select("lot", "title")) == to_multiset(
        [(None, "unnumbered")]
    )


def test_publish_partitions_by_year_and_overwrites_previous_output(spark, tmp_path):
    publish(frame(spark, [record(), record(sale_date="null")]), str(tmp_path))
    partition_dirs = {path.name for path in tmp_path.glob("data/*/sale_year=*")}
    assert partition_dirs == {"sale_year=2021", "sale_year=__HIVE_DEFAULT_PARTITION__"}

    republished_df = publish(
        frame(spark, [record(sale_date="0999-01-01")]), str(tmp_path)
    )
    assert to_multiset(republished_df.select("sale_year")) == to_multiset([(999,)])
