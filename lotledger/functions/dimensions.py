"""Normalize free-text sizes to strings like '30 x 40cm', and parse either form into numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

from lotledger.functions.text import ColumnOrName
from lotledger.schema import NULL_PLACEHOLDER

# A free-text size is a label, optional filler, two or three numbers and a unit. Numbers may be
# empty and a separator is a single character, so 'by' parses as two separators around an empty
# number. A naive regex takes cubic time, so these fragments are written to prevent backtracking.
_LABEL_CHARACTER = r"[A-Za-z' .]"
_NUMBER = r"\d*+(?:[.,]\d++)?"
_SEPARATOR = r"\s*+[x×by]\s*+"
_UNIT = r"cm|mm|m"

# The Unicode flag is needed because a plain \b ignores non-ASCII letters in newer Java versions.
_WORD_BOUNDARY = r"(?U:\b)"

# Skip positions inside a run of digits or whitespace: any match there also matches from its start.
_NOT_INSIDE_A_RUN = r"(?!(?<=\d)\d|(?<=\s)\s)"

# Only attempt a match if the lookahead finds the end of a size, and only from the first word of a
# line, since any later word is reachable from there.
_SIZE_LOOKAHEAD = rf"(?=.*?{_NOT_INSIDE_A_RUN}(?:{_SEPARATOR}{_NUMBER}){{1,2}}\s*+(?:{_UNIT}){_WORD_BOUNDARY})"
_UP_TO_FIRST_WORD_OF_A_LINE = rf"(?s:.*?)(?<!.)(?>.*?{_WORD_BOUNDARY})"

# Only try filler after the longest label, since shorter labels would retry the same positions.
_LABEL_AND_FILLER = (
    rf"({_LABEL_CHARACTER}*)(?! )(?:|(?!{_LABEL_CHARACTER}).+?{_NOT_INSIDE_A_RUN})"
)

_SIZE = (
    rf"{_WORD_BOUNDARY}{_SIZE_LOOKAHEAD}{_LABEL_AND_FILLER}({_NUMBER}){_SEPARATOR}({_NUMBER})"
    rf"(?:({_SEPARATOR})({_NUMBER}))?\s*+({_UNIT}){_WORD_BOUNDARY}"
)

# The possessive quantifier prevents a stack overflow on long lists of sizes.
_TEXT_WITH_SIZES = rf"\A(?:{_UP_TO_FIRST_WORD_OF_A_LINE}(?:{_SIZE})++)?(?s:.*)"

_STORED_NUMBER = r"(\d{1,9}(?:\.\d+)?)"
_STORED_SIZE = rf"\A[A-Za-z' ]*{_STORED_NUMBER} x {_STORED_NUMBER}(?: x {_STORED_NUMBER})?({_UNIT})\z"

# Strict parser patterns for a dimension value (e.g. '1,200', '30,5', '30 1/2') and a separator.
_DIMENSION_VALUE = r"\d{1,6}(?:[.,]\d{1,6})?(?: \d{1,2}/[1-9]\d?)?"
_DIMENSION_SEPARATOR = r" ?(?:x|×|by) ?"
_CM_PER_UNIT = {"mm": 0.1, "cm": 1.0, "m": 100.0, "in": 2.54, "inches": 2.54}


def metric_size(text: ColumnOrName) -> Column:
    """The metric size in a cleaned text, or 'null': '12 x 16 in. (30,5 x 40 cm)' is '30.5 x 40cm'.

    Of several sizes the last one counts, together with the last depth that any of them gave.
    """
    parts = split(regexp_replace(text, _TEXT_WITH_SIZES, "$1;$2;$3;$4;$5;$6"), ";")
    label, height, width, depth_separator, depth, unit = (
        get(parts, n) for n in range(6)
    )
    size = concat_ws(
        "",
        label,
        height,
        when(_starts_with_digit(height), " x "),
        width,
        when(_starts_with_digit(width) & (depth_separator != ""), " x "),
        depth,
        unit,
    )
    normalized = replace(replace(trim(size), lit(NULL_PLACEHOLDER)), lit(","), lit("."))
    return coalesce(nullif(normalized, lit("")), lit(NULL_PLACEHOLDER))


def parse_size_cm(size: ColumnOrName) -> tuple[Column, Column, Column]:
    """Parse a normalized size into height, width and depth in cm, or NULLs if unparseable."""
    unit = regexp_extract(size, _STORED_SIZE, 4)

    def parse_dimension(group: int) -> Column:
        value = nullif(regexp_extract(size, _STORED_SIZE, group), lit("")).cast(
            "double"
        )
        return (
            when(unit == "mm", value / 10)
            .when(unit == "m", value * 100)
            .otherwise(value)
        )

    return parse_dimension(1), parse_dimension(2), parse_dimension(3)


def parse_size_mm(size: ColumnOrName) -> tuple[Column, Column]:
    """Parse a normalized size into height and width in mm, rounded half up. NULL if unparseable."""
    unit = regexp_extract(size, _STORED_SIZE, 4)
    factor = when(unit == "mm", 1).when(unit == "m", 1000).otherwise(10)

    def parse_dimension(group: int) -> Column:
        # Decimals represent halves exactly, and digits beyond 0.1 mm cannot affect the rounding.
        digits = regexp_extract(
            regexp_extract(size, _STORED_SIZE, group), r"\d+\.?\d{0,4}", 0
        )
        return F.round(digits.try_cast("decimal(13, 4)") * factor).cast("bigint")

    return parse_dimension(1), parse_dimension(2)


def extract_raw_size(text: ColumnOrName) -> Column:
    """Extract the first well-formed size from scraped text, lowercased, or NULL if there is none.

    A size has two or three dimensions and ends in a unit, e.g. '30 1/2 x 40 cm'. Metric sizes take
    precedence over sizes in inches.
    """
    normalized = lower(regexp_replace(text, r"[\s\xa0]+", " "))

    def extract_first_size(units: str) -> Column:
        pattern = rf"(?:{_DIMENSION_VALUE}(?: ?(?:{units})\.?)?{_DIMENSION_SEPARATOR}){{1,2}}{_DIMENSION_VALUE} ?(?:{units})"
        return regexp_substr(normalized, lit(rf"(?<![\d.,/]){pattern}(?!\p{{L}})"))

    return coalesce(extract_first_size(_UNIT), extract_first_size("inches|in"))


def parse_raw_size_cm(size: ColumnOrName) -> Column:
    """Parse the output of :func:`extract_raw_size` into an array of dimensions in cm.

    A dimension without a unit uses the unit of the last dimension.
    """
    factors = create_map(
        *(lit(value) for entry in _CM_PER_UNIT.items() for value in entry)
    )

    def convert_to_cm(dimension: Column) -> Column:
        normalized = regexp_replace(
            dimension, r"\A([1-9]\d{0,2}),(\d{3})(?!\d)", "$1$2"
        )
        whole, numerator, denominator = (
            regexp_extract(translate(normalized, ",", "."), pattern, 1).try_cast(
                "double"
            )
            for pattern in (r"\A([\d.]+)", r"(\d+)/", r"/(\d+)")
        )
        fraction = when(dimension.contains("/"), numerator / denominator).otherwise(0)
        unit = coalesce(
            regexp_substr(dimension, lit("[a-z]+")),
            regexp_substr(size, lit(r"[a-z]+\z")),
        )
        return (whole + fraction) * factors[unit]

    return transform(split(size, _DIMENSION_SEPARATOR), convert_to_cm)


def _starts_with_digit(number: Column) -> Column:
    return F.ascii(number).between(ord("0"), ord("9"))
