"""Test that merges with clustered output return the same rows and shuffle each side only once."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lotledger.operators.matching import KEY_RANGE, STRICT_RULE
from lotledger.operators.pruning import copartition_by_sale_range
from lotledger.operators.upsert import upsert
from lotledger.plans import merge, merge_sql, sync, sync_sql
from lotledger.plans.ingest import ingest_messages
from lotledger.settings import (
    MAX_LISTED_KEYS,
    MAX_PAIRS_PER_KEY,
    SMALL_FILE_BYTES,
    settings,
)
from lotledger.sources.dataset import STAGING, TARGET, TOPIC, Dataset
from lotledger.sources.tables import VersionedTable, create_scratch_table
from lotledger.streaming import loading, loading_sql
from tests.support import (
    to_multiset,
    make_message,
    payload,
    get_physical_plan,
    record,
    run_sql,
    write_tables,
)


@pytest.fixture(autouse=True)
def clustering(spark):
    """Treat all tables as large by disabling the small-file threshold and auto broadcast joins."""
    with settings(
        spark, {SMALL_FILE_BYTES: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def record_shuffles(monkeypatch) -> list[int]:
    """Capture the number of full-record shuffles in each write to the target table."""
    shuffle_counts = []
    original_write = VersionedTable.write

    def count_shuffles_and_write(table, df, *partition_by):
        if TARGET in table.folder.path:
            exchange_inputs = re.findall(
                r"\(\d+\) Exchange\nInput (.*)", get_physical_plan(df)
            )
            shuffle_counts.append(
                sum(
                    "medium#" in columns or "best#" in columns
                    for columns in exchange_inputs
                )
            )
        return original_write(table, df, *partition_by)

    monkeypatch.setattr(VersionedTable, "write", count_shuffles_and_write)
    return shuffle_counts


def test_sync_latest_scrapes_shuffles_each_side_once(spark, odd_dir, record_shuffles):
    synced_df = sync.sync_latest_scrapes(spark, odd_dir)
    assert to_multiset(synced_df) == to_multiset(
        run_sql(sync_sql.TARGET_WITH_LATEST_SCRAPES, odd_dir)
    )
    assert record_shuffles == [2]


def test_streaming_upsert_shuffles_each_side_once_per_batch(
    spark, tmp_path, record_shuffles
):
    messages = [
        make_message(n, payload(lot=lot, title=f"t{n}"), days=31 * n)
        for n, lot in enumerate("878")
    ]
    input_dir = write_tables(
        tmp_path, **{TARGET: [record(), record(lot="9")], TOPIC: messages}
    )
    merged_df = loading.stream_upsert_merge(spark, input_dir)
    assert to_multiset(merged_df) == to_multiset(
        run_sql(loading_sql.MONTHLY_MERGED_TARGET, input_dir)
    )
    assert record_shuffles == [2, 2, 2]


def test_sync_shuffles_each_side_once_per_rerun(spark, tmp_path, record_shuffles):
    duplicate_messages = [
        make_message(n, payload(artfacts_artist_id="2")) for n in range(3)
    ]
    input_dir = write_tables(
        tmp_path, **{TARGET: [record()], TOPIC: duplicate_messages}
    )
    assert to_multiset(sync.sync_rerun_growth(spark, input_dir)) == to_multiset(
        [("1", 1, 1, 1), ("2", 0, 3, 9)]
    )
    assert record_shuffles == [2, 2]


def test_merge_packs_short_string_columns_before_shuffle(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    merged_df = upsert(
        *copartition_by_sale_range(dataset.target(), dataset.staging(), STRICT_RULE, 4)
    )
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput (.*)", get_physical_plan(merged_df)
    )
    expected_columns = {"title", "medium", "bundled_texts", "loose_texts", KEY_RANGE}
    assert [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs] == [
        expected_columns,
        expected_columns,
    ]
    assert to_multiset(merged_df.drop("merge_action")) == to_multiset(
        run_sql(merge_sql.MERGED_TARGET, odd_dir)
    )


def test_range_count_scales_with_row_count_regardless_of_file_size(spark):
    defaults = {name: lit(value) for name, value in record().items()}
    lots_df = spark.range(600_000).withColumns(
        defaults | {"lot": col("id").cast("string")}
    )
    target_df, staged_df, rule = copartition_by_sale_range(
        lots_df, lots_df, STRICT_RULE, 1
    )
    range_sizes = target_df.union(staged_df).groupBy(KEY_RANGE).count().collect()
    assert rule.ranges == len(range_sizes) == 4
    assert max(row["count"] for row in range_sizes) < 450_000


def test_ingest_uses_zstd_and_concurrent_writers_regardless_of_session_config(
    spark, odd_dir, monkeypatch
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_write = VersionedTable.write

    def capture_limit_and_write(table, df, *partition_by):
        writer_limits.append(int(df.sparkSession.conf.get(max_writers_key)))
        return original_write(table, df, *partition_by)

    monkeypatch.setattr(VersionedTable, "write", capture_limit_and_write)
    with settings(spark, {max_writers_key: "0"}):
        ingest_result = ingest_messages(
            Dataset(spark, odd_dir).messages(), create_scratch_table(spark, STAGING)
        )
        assert spark.conf.get(max_writers_key) == "0"
    assert min(writer_limits) > len(ingest_result.folders) == 3
    metadata = pq.read_metadata(
        ingest_result.records().inputFiles()[0].removeprefix("file://")
    )
    assert metadata.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (merge.upsert_relaxed_match, merge_sql.MERGED_BY_RELAXED_RULE),
        (merge.upsert_without_fanout, merge_sql.MERGED_WITH_BEST_MATCH),
        (merge.delete_matched, merge_sql.UNMATCHED_TARGET),
    ],
    ids=["relaxed", "best match", "delete"],
)
def test_sale_range_partitioning_colocates_matching_rows(spark, odd_dir, job, sql):
    assert to_multiset(job(spark, odd_dir)) == to_multiset(run_sql(sql, odd_dir))


@pytest.mark.parametrize(
    ("job", "sql", "max_listed"),
    [
        (sync.sync_latest_scrapes, sync_sql.TARGET_WITH_LATEST_SCRAPES, "10"),
        (merge.upsert_merge, merge_sql.MERGED_TARGET, "10"),
        (merge.upsert_merge, merge_sql.MERGED_TARGET, "1"),
    ],
    ids=["latest", "upsert", "too many to list"],
)
def test_range_partitioned_merge_handles_hot_keys(
    spark, tmp_path, job, sql, max_listed
):
    target_rows = [
        record(lot=lot, title=f"stored {n}")
        for n, lot in enumerate([*"11122234", None])
    ]
    staged_fields = [
        {"lot": lot, "title": f"staged {n}"} for n, lot in enumerate("11122245")
    ]
    tables = {
        TARGET: target_rows,
        STAGING: [record(**fields) for fields in staged_fields],
        TOPIC: [
            make_message(n, payload(**fields)) for n, fields in enumerate(staged_fields)
        ],
    }
    input_dir = write_tables(tmp_path, **tables)
    with settings(spark, {MAX_PAIRS_PER_KEY: "8", MAX_LISTED_KEYS: max_listed}):
        assert to_multiset(job(spark, input_dir)) == to_multiset(
            run_sql(sql, input_dir)
        )
