"""Check the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from lotledger.operators.matching import STRICT_RULE, find_unmatched_staged
from lotledger.operators.normalize import normalize_messages
from lotledger.operators.offsets import get_committed_offsets, filter_unread_messages
from lotledger.operators.pruning import prune_by_batch_keys
from lotledger.operators.upsert import upsert
from lotledger.plans import dumps, match_audit, profiling
from lotledger.schema import MATCH_COLUMNS
from lotledger.settings import MAX_LISTED_KEYS, settings
from lotledger.sources.dataset import Dataset
from tests.support import get_physical_plan


@pytest.fixture
def dataset(spark, odd_dir):
    """Yield the edge-case dataset with automatic broadcast joins disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Dataset(spark, odd_dir)


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def get_scanned_columns(df) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_ingest_parses_each_payload_once_in_jvm_without_shuffle(dataset):
    records_df = normalize_messages(dataset.messages()).filter(
        "sale_date > '2021' AND lot != ''"
    )
    assert set(get_plan_operators(records_df)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }
    assert get_physical_plan(records_df).count("from_json(") == 1


def test_upsert_scans_and_shuffles_each_side_once(dataset):
    operators = get_plan_operators(upsert(dataset.target(), dataset.staging()))
    assert [
        operators.count(name) for name in ("Scan", "Exchange", "SortMergeJoin")
    ] == [2, 2, 1]


def test_find_unmatched_staged_scans_only_target_match_columns(dataset):
    unmatched_df = find_unmatched_staged(dataset.target(), dataset.staging())
    assert set(MATCH_COLUMNS) in get_scanned_columns(unmatched_df)


def test_reports_prune_unused_columns(spark, odd_dir):
    assert get_scanned_columns(profiling.priced_lot_share(spark, odd_dir)) == [
        {"realized_price"}
    ]
    dates_df = dumps.normalize_sale_dates(spark, odd_dir)
    assert get_scanned_columns(dates_df) == [{"scrape_id", "sale_date"}] * 2


def test_committed_offset_filter_is_pushed_down(dataset):
    unread_df = filter_unread_messages(
        dataset.messages(), get_committed_offsets(dataset.offsets())
    )
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(msg_offset,100\)",
        get_physical_plan(unread_df),
    )


def test_batch_keys_are_broadcast_only_within_limit(spark, dataset):
    def is_broadcast(max_keys: int) -> bool:
        with settings(spark, {MAX_LISTED_KEYS: str(max_keys)}):
            pruned_df = prune_by_batch_keys(
                dataset.target(), dataset.staging(), STRICT_RULE.key_hash()
            )
        return "BroadcastExchange" in get_plan_operators(pruned_df)

    batch_size = dataset.staging().count()
    assert (is_broadcast(batch_size), is_broadcast(batch_size - 1)) == (True, False)


def test_sample_pairs_applies_group_limit_before_and_after_shuffle(dataset):
    sample_df = match_audit.sample_pairs(dataset.target(), dataset.staging())
    assert get_plan_operators(sample_df).count("WindowGroupLimit") == 2
