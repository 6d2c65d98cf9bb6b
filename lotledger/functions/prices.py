"""The record table's 'US$' price format, and strict parsers for raw and stored prices."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    create_map,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    substring_index,
    translate,
    try_element_at,
    when,
)

from lotledger.functions.text import ColumnOrName, column

# One amount in the 'US$' format: up to three digits followed by optional thousands groups.
_GROUPED_DIGITS = r"\d{1,3}(?:,\d{3})*+"

# Symbols and codes that identify each currency in scraped prices.
CURRENCY_MARKERS = {
    "USD": ("US$", "USD", "$"),
    "HKD": ("HK$", "HKD"),
    "EUR": ("€", "EUR"),
    "GBP": ("£", "GBP"),
    "JPY": ("¥", "JPY"),
    "CHF": ("CHF",),
}
_CURRENCY_BY_MARKER = {
    marker: code for code, markers in CURRENCY_MARKERS.items() for marker in markers
}
_MARKER = "|".join(map(re.escape, _CURRENCY_BY_MARKER))

_AMOUNT = r"\d++(?:,\d{3})*+(?:\.\d\d)?"
_DOLLARS = r"US\$\d{1,3}(?:,\d{3}){0,3}"


def extract_amounts(text: ColumnOrName) -> Column:
    """Extract the amounts used by :func:`relabel_as_usd` from cleaned text, in order."""
    return regexp_extract_all(text, lit(_GROUPED_DIGITS), 0)


def relabel_as_usd(text: ColumnOrName) -> Column:
    """A cleaned price in the record table's pattern: '1,200-1,800' gives 'US$1,200 - US$1,800'.

    Text without an amount stays. Nothing is converted or repaired: pounds are relabelled, and
    '25000' becomes two amounts. :func:`price_amounts` reads prices without that damage.
    """
    amounts = nullif(array_join(extract_amounts(text), " - US$"), lit(""))
    return coalesce(concat(lit("US$"), amounts), text)


def price_amounts(text: ColumnOrName) -> Column:
    """Parse a scraped price into one or two decimal strings. Return NULL if unparseable."""
    stripped = regexp_replace(text, rf"{_MARKER}|[ \n]", "")
    validated = regexp_substr(stripped, lit(rf"\A{_AMOUNT}(?:[-–]{_AMOUNT})?\z"))
    return split(translate(validated, "–,", "-"), "-")


def price_currency(text: ColumnOrName) -> Column:
    """Return the code for the first currency marker in a scraped price, or NULL if none."""
    codes = create_map(
        *(lit(value) for entry in _CURRENCY_BY_MARKER.items() for value in entry)
    )
    return try_element_at(codes, regexp_extract(text, _MARKER, 0))


def dollar_amount(text: ColumnOrName) -> Column:
    """Parse a stored price consisting of exactly one USD amount. Return NULL otherwise."""
    return when(column(text).rlike(rf"\A{_DOLLARS}\z"), _parse_digits(text))


def parse_usd_range(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse a stored estimate of one or two USD amounts into (first, last), or NULLs if invalid."""
    is_valid = column(text).rlike(rf"\A{_DOLLARS}(?:(?: - |–){_DOLLARS})?\z")
    first = substring_index(text, "$", 2)
    last = substring_index(text, "$", -1)
    return when(is_valid, _parse_digits(first)), when(is_valid, _parse_digits(last))


def _parse_digits(text: ColumnOrName) -> Column:
    return regexp_replace(text, r"\D+", "").cast("bigint")
