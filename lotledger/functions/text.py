"""Text cleaning, missing-value handling and tokenization."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from lotledger.schema import NULL_PLACEHOLDER

ColumnOrName = Column | str

_WORD = r"[\p{L}\p{N}]+"


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*values: ColumnOrName) -> Column:
    """Check that none of the values is SQL NULL."""
    return all_of(column(value).isNotNull() for value in values)


def decode_utf8(raw: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return make_valid_utf8(column(raw).cast("string"))


def clean_text(text: ColumnOrName) -> Column:
    """Remove line feeds from a scraped value. NULL or empty input becomes 'null'."""
    text = column(text)
    return when(text != "", replace(text, lit("\n"))).otherwise(NULL_PLACEHOLDER)


def is_known(text: ColumnOrName) -> Column:
    """Check that a string is not NULL, 'null' or empty. The result is never NULL."""
    text = column(text)
    return text.isNotNull() & ~text.isin(NULL_PLACEHOLDER, "")


def all_known(*texts: ColumnOrName) -> Column:
    """Check that none of the strings is NULL, 'null' or empty."""
    return all_of(map(is_known, texts))


def known_or_null(text: ColumnOrName) -> Column:
    """Replace 'null' and empty strings with SQL NULL."""
    return when(is_known(text), column(text))


def is_digits(text: ColumnOrName) -> Column:
    """Check that a string consists only of ASCII digits. A trailing line feed fails the check."""
    return column(text).rlike(r"\A[0-9]+\z")


def whole_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a 32-bit integer. Return NULL for other input or on overflow."""
    return when(is_digits(text), column(text).try_cast("int"))


def lot_digits(label: ColumnOrName) -> Column:
    """Extract the ASCII digits from a lot label: 'Lot 12A-3' becomes '123', NULL becomes ''."""
    return coalesce(regexp_replace(label, "[^0-9]+", ""), lit(""))


def without_leading_zeros(text: ColumnOrName) -> Column:
    """Strip leading zeros from a digit string of any length. Other text is unchanged."""
    return regexp_replace(text, r"\A(?=[0-9]++\z)0+(?=[0-9])", "")


def normalize_integer(text: ColumnOrName) -> Column:
    """Normalize an exported integer string: ' 00518.0' becomes '518'. Return NULL if invalid."""
    digits = regexp_extract(text, r"\A\s*+(?:0(?=\d))*+(\d++)(?:\.0++)?\s*+\z", 1)
    return nullif(digits, lit(""))


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def word_set(text: ColumnOrName) -> Column:
    """Return the distinct words, sorted so that equal sets compare equal as arrays."""
    return sort_array(array_distinct(tokenize_words(text)))


def is_subset(subset: ColumnOrName, superset: ColumnOrName) -> Column:
    """Check that every element of ``subset`` is in ``superset``. NULL if either array is NULL."""
    return array_size(array_except(subset, superset)) == 0


def contains_all_words(text: ColumnOrName, other: ColumnOrName) -> Column:
    """Check that every word of ``other`` occurs in ``text``. NULL if either input is NULL.

    Short-circuits to skip tokenization in the most common cases: the strings are identical, or
    the first word of ``other`` is missing from ``text``.
    """
    has_first_word = lower(text).contains(regexp_extract(lower(other), _WORD, 0))
    has_all_words = has_first_word & is_subset(
        tokenize_words(other), tokenize_words(text)
    )
    return (column(text) == column(other)) | has_all_words


def fingerprint(*values: ColumnOrName) -> Column:
    """Hash the values into a 32-byte SHA-256 digest for use as a compact key."""
    fields = [column(value).alias(str(index)) for index, value in enumerate(values)]
    return unhex(sha2(to_json(struct(*fields)), 256))
