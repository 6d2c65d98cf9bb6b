"""Parse provider sale date formats and truncate timestamps in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    date_from_unix_date,
    find_in_set,
    lit,
    make_date,
    nullif,
    pmod,
    regexp_replace,
    rtrim,
    split,
    timestamp_micros,
    try_element_at,
    unix_micros,
    upper,
    when,
)

from lotledger.functions.text import ColumnOrName, column
from lotledger.schema import NULL_PLACEHOLDER

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_YEAR = "((?!0000)[0-9]{4})"
_MONTH_NUMBER = "(0[1-9]|1[0-2])"
_MONTH_NAME = "(" + "|".join(f"(?iu:{name[0]}){name[1:]}" for name in _MONTHS) + ")"
_DAY = "(0[1-9]|[12][0-9]|3[01])"
_TIME_OF_DAY = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}"

# Supported formats: 2021-03-05T23:59:00.000Z, 05 Mar 2021 and Mar 05, 2021.
_SINGLE_DATE = (
    f"(?:{_YEAR}-{_MONTH_NUMBER}-{_DAY}T{_TIME_OF_DAY}Z"
    f"|{_DAY} {_MONTH_NAME} {_YEAR}"
    f"|{_MONTH_NAME} {_DAY}, {_YEAR})"
)

# Matches a single date or a range, ignoring segments after the second. The last alternative is a
# catch-all, so the replacement always yields the same number of parts.
_DATE_OR_RANGE = (
    rf"(?s)\A(?:{_SINGLE_DATE} *(?:(?: - )*+| - {_SINGLE_DATE} *(?: - .*)?)|.*)\z"
)

# Year, month and day capture groups for the start and end dates, across all supported formats.
_RANGE_PARTS = "$1$6$9,$2$5$7,$3$4$8,$10$15$18,$11$14$16,$12$13$17"

_MONTH_SPELLINGS = ",".join(
    [f"{number:02}" for number in range(1, 13)] + list(_MONTHS)
).upper()


def parse_sale_date(text: ColumnOrName) -> Column:
    """Parse a sale date, using the end date for a range. Return NULL if unparseable.

    A day past the end of the month is clamped to its last day. No time zone conversion is applied.
    """
    range_parts = regexp_replace(text, _DATE_OR_RANGE, _RANGE_PARTS)
    parts = split(nullif(rtrim(range_parts, lit(",")), lit("")), ",")
    year, month, day = (try_element_at(parts, lit(index)) for index in (-3, -2, -1))
    month_offset = (find_in_set(upper(month), lit(_MONTH_SPELLINGS)) - 1) % 12
    january_date = make_date(year.cast("int"), lit(1), day.cast("int"))
    return add_months(january_date, month_offset)


def normalize_sale_date(text: ColumnOrName) -> Column:
    """Format a cleaned sale date as yyyy-MM-dd. Preserve 'null'; return NULL if unparseable."""
    return coalesce(
        parse_sale_date(text).cast("string"),
        when(column(text) == NULL_PLACEHOLDER, NULL_PLACEHOLDER),
    )


def real_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date. Return NULL for other formats and invalid dates."""
    text = column(text)
    return when(
        text.rlike(rf"\A{_YEAR}-{_MONTH_NUMBER}-{_DAY}\z"), text.try_cast("date")
    )


def epoch_period_index(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the timestamp's fixed-length period, counted from the Unix epoch."""
    micros = unix_micros(timestamp)
    period = lit(period_micros)
    return call_function("div", micros - pmod(micros, period), period)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_micros(epoch_period_index(timestamp, HOUR_MICROS) * HOUR_MICROS)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(epoch_period_index(timestamp, DAY_MICROS).cast("int"))
