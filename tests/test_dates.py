import calendar
import itertools
import random
from datetime import UTC, date, datetime

from lotledger.functions.dates import normalize_sale_date, real_date, utc_day, utc_hour
from lotledger.settings import settings
from tests.support import to_multiset, evaluate_column_function, frame

PARSEABLE_DATES = {
    "2021-03-05T23:59:00.000Z": "2021-03-05",
    "05 Mar 2021": "2021-03-05",
    "mar 07, 2021  ": "2021-03-07",
    "31 Feb 2021": "2021-02-28",
    "Feb 30, 2020": "2020-02-29",
    "01 Jan 0001": "0001-01-01",
    "10 oct 1582": "1582-10-10",
    "9999-12-31T00:00:00.999Z": "9999-12-31",
}
UNPARSEABLE_DATES = [
    " ",
    "5 Mar 2021",
    "05 MAR 2021",
    " 05 Mar 2021",
    "05  Mar 2021",
    "05 Mar 2021\t",
    "05 Mar 2021\r",
    "00 Mar 2021",
    "32 Mar 2021",
    "05 Mar 0000",
    "05 March 2021",
    "０５ Mar 2021",
    "2021-03-05",
    "2021-13-05T00:00:00.000Z",
    "2021-03-05T24:00:00.000Z",
    "2021-03-05T00:00:00Z",
    "2021-03-05t00:00:00.000z",
    "Null",
]


def test_normalizes_single_dates(spark):
    cases = (
        PARSEABLE_DATES | dict.fromkeys(UNPARSEABLE_DATES) | {"null": "null", "": None}
    )
    assert (
        dict(zip(cases, evaluate_column_function(spark, normalize_sale_date, cases)))
        == cases
    )


def test_date_range_returns_second_date_if_first_two_parts_parse(spark):
    cases = {}
    parts = ["05 Mar 2021", "mar 07, 2021  ", "31 Feb 2021", "", " ", "soon", "null"]
    for length in (2, 3, 4):
        for start, *rest in itertools.product(parts, repeat=length):
            end = rest[0] if any(rest) else start
            cases[" - ".join([start, *rest])] = PARSEABLE_DATES.get(
                start
            ) and PARSEABLE_DATES.get(end)
    assert (
        dict(zip(cases, evaluate_column_function(spark, normalize_sale_date, cases)))
        == cases
    )


def test_all_date_formats_round_trip(spark):
    rng = random.Random(0)
    cases = {}
    for day in (
        date.fromordinal(rng.randint(1, date.max.toordinal())) for _ in range(300)
    ):
        month = calendar.month_abbr[day.month]
        date_strings = (
            f"{day.isoformat()}T12:30:59.123Z",
            f"{day.day:02} {month.lower()} {day.year:04}",
            f"{month} {day.day:02}, {day.year:04}",
        )
        cases |= dict.fromkeys(date_strings, day.isoformat())
    assert (
        dict(zip(cases, evaluate_column_function(spark, normalize_sale_date, cases)))
        == cases
    )


def test_real_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2021-02-29",
        "2021-3-5",
        " 2020-02-29",
        "2020-02-29\n",
        "0000-01-01",
        "2021",
        None,
    ]
    cases = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid_dates)
    assert dict(zip(cases, evaluate_column_function(spark, real_date, cases))) == cases


def test_utc_hour_and_day_ignore_session_time_zone(spark):
    timestamps = [
        datetime(2024, 10, 31, 23, 50, tzinfo=UTC),
        datetime(1969, 12, 31, 0, 1, tzinfo=UTC),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        df = frame(spark, [(ts,) for ts in timestamps], "at timestamp")
        actual = to_multiset(df.select(utc_hour("at"), utc_day("at")))
    assert actual == to_multiset((ts.replace(minute=0), ts.date()) for ts in timestamps)
