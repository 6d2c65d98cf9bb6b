"""Check the match and merge audits against hand-computed results on a small dataset."""

from datetime import date

import pytest

from lotledger.plans import dumps, maintenance, match_audit, merge_audit, profiling
from lotledger.schema import HOUSE, PAIR_FIELDS
from tests.support import (
    START,
    to_multiset,
    make_message,
    payload,
    record,
    write_tables,
)

DAY = "2021-03-05"
STORED = [
    # Lot 7 has two target rows and three staged rows.
    *[record(title="Boat", medium="oil", realized_price="US$100")] * 2,
    # Lot 8 is from the preferred source, so its missing title is not overwritten.
    record(lot="8", record_source="artsy"),
    # Lot 9 has a shorter auction house name than its staged record.
    record(lot="9", **{HOUSE: "Alder"}),
    # Lot 10 has target rows dated three days before and after its staged record.
    record(lot="10", sale_date="2021-03-02", title=" "),
    record(lot="10", sale_date="2021-03-08", title=None),
    record(lot="11A", sale_date="2021-02-30"),
]
STAGED = [
    *[record(title="Red Boat", location="Brawont", realized_price="US$100")] * 3,
    record(lot="8", title="Dusk"),
    record(lot="9"),
    record(lot="10", record_source="artsy"),
]
MESSAGES = [
    make_message(1, payload(realized_price="100")),
    make_message(2, payload(realized_price="200")),
    make_message(3, payload(realized_price=None)),
    make_message(4, payload(realized_price="200", lot="9"), days=1),
]
VERDICTS = [
    (record(), True),
    (record(), None),
    (record(**{HOUSE: "Alder"}), True),
    (record(**{HOUSE: "Birch"}), False),
    (record(lot="8"), False),
]
ESTIMATES = ["US$1,000 - 2,000", "$25000", "£900", "£1,500.50", "1200", "on request"]

EXPECTED = {
    merge_audit.merge_dry_run: [
        ("merged", "mutualart", "mutualart", 6),
        ("merged", "artsy", "mutualart", 1),
        ("kept", "mutualart", None, 4),
        ("inserted", None, "mutualart", 1),
        ("inserted", None, "artsy", 1),
    ],
    merge_audit.merge_change_feed: [
        *[("1", "7", DAY, "title", "Boat", "Red Boat")] * 6,
        *[("1", "7", DAY, "medium", "oil", "null")] * 6,
        *[("1", "7", DAY, "location", "null", "Brawont")] * 6,
    ],
    merge_audit.reconcile_topic_with_target: [
        (date(2024, 10, 1), "mutualart", 3, 0, 1),
        (date(2024, 10, 2), "mutualart", 1, 1, 0),
    ],
    match_audit.ambiguous_matches: [("1", "7", DAY, 2, 3, 6, 3, 2)],
    match_audit.near_miss_pairs: [(HOUSE, "Alder", "Alder & Finch", 1, "finch", True)],
    match_audit.date_shifted_matches: [
        ("1", "10", DAY, "Alder & Finch", "Spring Sale", "2021-03-02", -3)
    ],
    match_audit.match_key_skew: [
        (1, "1", "7", DAY, 2, 3, 6, False),
        (2, "1", "8", DAY, 1, 1, 1, False),
        (3, "1", "9", DAY, 1, 1, 1, False),
    ],
    match_audit.match_rule_quality: [
        ("key_only", 2, 1, 0, 1, 2 / 3, 1.0),
        ("one_way", 1, 0, 1, 2, 1.0, 0.5),
        ("either_way", 2, 0, 0, 2, 1.0, 1.0),
    ],
    maintenance.validate_target_records: [
        ("1", "11A", "2021-02-30", "lot", "11A"),
        ("1", "11A", "2021-02-30", "sale_date", "2021-02-30"),
    ],
    dumps.price_relabel_audit: [
        ("estimate_price", "USD", 2, 1, 1),
        ("estimate_price", "GBP", 2, 1, 2),
        ("estimate_price", None, 1, 1, 1),
    ],
    profiling.priced_lot_share: [(7, 2, 200 / 7)],
}


def make_review(review_id: int, stored: dict, same_lot: bool | None) -> dict:
    records_by_side = {"target": stored, "staged": record()}
    pair_values = {
        f"{side}_{field}": values[name]
        for side, values in records_by_side.items()
        for field, name in PAIR_FIELDS.items()
    }
    return {
        "review_id": review_id,
        "reviewed_at": START,
        "same_lot": same_lot,
        **pair_values,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("audited"),
        merged_auction_record=STORED,
        incoming_auction_record=STAGED,
        lot_messages=MESSAGES,
        match_reviews=[
            make_review(review_id, *verdict)
            for review_id, verdict in enumerate(VERDICTS)
        ],
        mutualart_lots=[
            payload(estimate_price=price) | {"scrape_id": n}
            for n, price in enumerate(ESTIMATES)
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, folder, job):
    assert to_multiset(job(spark, folder)) == to_multiset(EXPECTED[job])


def test_merge_value_loss_counts_outcomes_per_matched_pair(spark, folder):
    rows = merge_audit.merge_value_loss(spark, folder).collect()
    counts_by_column = {name: counts for name, *counts in rows}
    assert len(counts_by_column) == 18
    assert {
        name: counts for name, counts in counts_by_column.items() if any(counts)
    } == {
        "location": [6, 0, 0, 0],
        "medium": [0, 6, 0, 0],
        "title": [0, 0, 6, 1],
    }


def test_completeness_distinguishes_null_sentinel_and_blank_values(spark, folder):
    title_stats_df = profiling.record_completeness(spark, folder).filter(
        "column_name = 'title'"
    )
    expected = [
        ("mutualart", "title", 1, 2, 1, 2, 1),
        ("artsy", "title", 0, 1, 0, 0, 0),
    ]
    assert to_multiset(title_stats_df) == to_multiset(expected)
