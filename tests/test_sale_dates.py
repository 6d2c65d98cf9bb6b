"""Test that missing dates are backfilled from the same sale and neither table loses rows."""

from lotledger.plans.sale_dates import backfill_sale_dates
from lotledger.schema import HOUSE, SALE_TITLE
from lotledger.sources.tables import create_scratch_table
from tests.support import to_multiset, frame, record


def lot(
    sale_title: str | None, sale_date: str | None, house: str = "Alder & Finch"
) -> dict:
    return record(sale_date=sale_date, **{HOUSE: house, SALE_TITLE: sale_title})


def test_backfills_from_either_table_when_candidate_dates_are_within_a_week(spark):
    dated_rows = [
        lot("Spring Prints I", "2021-03-01"),
        lot("Autumn Prints", "2021-03-09"),
    ]
    unresolvable_rows = [
        lot("Prints", ""),
        lot("Spring", None, "Álder"),
        lot("–", "null"),
        lot(None, None),
    ]
    initial_rows = {
        "target": [
            *dated_rows,
            *unresolvable_rows,
            *[lot("prints, SPRING", None, "Finch")] * 2,
        ],
        "staging": [lot("Spring Prints II", "08 Mar 2021"), lot("Autumn", "null")],
    }
    tables = {name: create_scratch_table(spark, name) for name in initial_rows}
    for name, table in tables.items():
        table.replace(frame(spark, initial_rows[name]))

    report_df = backfill_sale_dates(tables).select(
        "table_name", SALE_TITLE, "sale_date", "outcome"
    )
    assert to_multiset(report_df) == to_multiset(
        [
            *[("target", "prints, SPRING", "2021-03-08", "filled")] * 2,
            ("target", "Prints", "", "ambiguous"),
            ("target", "Spring", None, "no_donor"),
            ("target", "–", "null", "no_donor"),
            ("target", None, None, "no_donor"),
            ("staging", "Autumn", "2021-03-09", "filled"),
        ]
    )
    backfilled_rows = [lot("prints, SPRING", "2021-03-08", "Finch")] * 2
    assert to_multiset(tables["target"].read()) == to_multiset(
        [*dated_rows, *unresolvable_rows, *backfilled_rows]
    )
    assert to_multiset(tables["staging"].read()) == to_multiset(
        [initial_rows["staging"][0], lot("Autumn", "2021-03-09")]
    )
