"""Test reports on small inputs against hand-computed results."""

from datetime import timedelta

from lotledger.plans import backlog, currencies, dumps, market
from lotledger.schema import HOUSE
from tests.support import (
    START,
    to_multiset,
    frame,
    make_message,
    payload,
    record,
    write_tables,
)


def listings(source: str, field_name: str, values: list) -> list[dict]:
    return [
        payload(source, **{field_name: value}) | {"scrape_id": i}
        for i, value in enumerate(values)
    ]


def test_sell_through_counts_sales_in_any_currency(spark):
    estimate = {"estimate_price": "US$100 - US$200"}
    records = [
        record(lot="1", realized_price="€1,500", **estimate),
        record(lot="1", realized_price="Not sold"),
        record(lot="2", realized_price="US$900", **estimate),
        record(lot="3", realized_price="Not sold", **{HOUSE: "FINCH, Alder"}),
        record(lot="4", realized_price=None),
        record(lot="5", realized_price="US$900", **{HOUSE: " - "}),
    ]
    assert [
        row.asDict()
        for row in market.aggregate_house_results(frame(spark, records)).collect()
    ] == [
        {
            "house": "alder finch",
            "sale_year": 2021,
            "lots": 4,
            "sold": 2,
            "unsold": 1,
            "compared": 1,
            "below_estimate": 0,
            "above_estimate": 1,
            "sell_through": 2 / 3,
        }
    ]


def test_consumer_lag_counts_messages_from_last_committed_offset(spark, tmp_path):
    messages = [
        make_message(i, "", offset=offset, hours=i)
        for i, offset in enumerate((3, 5, 9))
    ]
    messages.append(make_message(7, "", partition=1, offset=0))
    rewound_offsets = [(0, 10, START), (0, 4, START + timedelta(days=1)), (2, 6, START)]
    input_dir = write_tables(
        tmp_path, lot_messages=messages, consumer_offsets=rewound_offsets
    )
    assert to_multiset(backlog.consumer_lag(spark, input_dir)) == to_multiset(
        [
            (0, 4, 10, 2, START + timedelta(hours=1)),
            (1, None, 1, 1, START),
            (2, 6, None, 0, None),
        ]
    )


def test_lateness_is_relative_to_max_timestamp_of_earlier_offsets(spark, tmp_path):
    event_hours = [48, 48, 47.999, 47.5, 46, 0, 49]
    messages = [
        make_message(msg_id, "", hours=hours)
        for msg_id, hours in enumerate(event_hours)
    ]
    input_dir = write_tables(
        tmp_path, lot_messages=[*messages, make_message(9, "", partition=1)]
    )
    expected = [(0, 7, 4, 3, 2, 1, 48.0), (1, 1, 0, 0, 0, 0, 0.0)]
    assert to_multiset(backlog.message_lateness(spark, input_dir)) == to_multiset(
        expected
    )


def test_size_audit_classifies_parsing_outcomes(spark, tmp_path):
    sizes = [
        "30 x 40 cm",
        "300 x 400 mm",
        "30 1/2 x 40 cm",
        "12 x 16 in",
        "Body 5 cm",
        None,
    ]
    input_dir = write_tables(tmp_path, artsy_lots=listings("artsy", "dimension", sizes))
    findings = [("kept", 2, 0), ("misread", 1, 2), ("missed", 1, 3), ("guessed", 1, 4)]
    expected = [("artsy", *finding) for finding in [*findings, ("no_size", 1, 5)]]
    assert to_multiset(dumps.size_misread_audit(spark, input_dir)) == to_multiset(
        expected
    )


def test_lot_number_collisions_ignore_formatting_differences(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        artsy_lots=listings("artsy", "lot", ["#12a", "#7"]),
        mutualart_lots=listings(
            "mutualart", "lot", ["Lot 12", "Lot 12A", "Lot 7", "A", "B"]
        ),
    )
    expected = [("1", "12", "2021-03-05", 3, 2, "12", "12a")]
    assert to_multiset(dumps.lot_number_collisions(spark, input_dir)) == to_multiset(
        expected
    )


def test_usd_conversion_uses_median_rate_of_nearest_year(spark, tmp_path):
    usd_rows = [
        ("1", 2018, "$110"),
        ("2", 2018, "$130"),
        ("2", 2018, "$90"),
        ("3", 2022, "$150"),
    ]
    eur_lots = [
        ("1", 2018),
        ("2", 2018),
        ("3", 2022),
        ("4", 2020),
        ("5", 2021),
        ("6", None),
    ]

    def make_dump(source: str, rows: list[tuple]) -> list[dict]:
        sale_dates = (year and f"05 Mar {year}" for _, year, _ in rows)
        return [
            payload(
                source, title="Boat", lot=lot, sale_date=sale_date, estimate_price=price
            )
            | {"scrape_id": scrape_id}
            for scrape_id, ((lot, _, price), sale_date) in enumerate(
                zip(rows, sale_dates)
            )
        ]

    non_usd_rows = [
        *((lot, year, "€100 - 200") for lot, year in eur_lots),
        ("7", 2018, "£100"),
    ]
    input_dir = write_tables(
        tmp_path,
        mutualart_lots=make_dump("mutualart", usd_rows),
        artsy_lots=make_dump("artsy", non_usd_rows),
    )
    prices_df = currencies.convert_prices_to_usd(spark, input_dir)
    estimates_df = prices_df.filter(
        "record_source = 'artsy' AND field_name = 'estimate_price'"
    )
    at_2018_rate = (2018, 1.2, 120.0, 240.0)
    at_2022_rate = (2022, 1.5, 150.0, 300.0)
    unconverted = (None,) * 4
    expected = enumerate(
        [
            at_2018_rate,
            at_2018_rate,
            at_2022_rate,
            at_2018_rate,
            at_2022_rate,
            unconverted,
            unconverted,
        ]
    )
    assert to_multiset(
        estimates_df.drop("record_source", "field_name", "currency")
    ) == to_multiset((scrape_id, *converted) for scrape_id, converted in expected)
