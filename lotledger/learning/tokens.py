"""Tokens for feature hashing, prefixed to distinguish the same word in different columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, concat_ws, lit, transform

from lotledger.functions.text import ColumnOrName, column, known_or_null, word_set


def value_token(prefix: str, value: ColumnOrName) -> Column:
    """Return an array with one token for the whole value. NULL gets its own token."""
    return array(concat_ws(":", lit(prefix), column(value).cast("string")))


def word_tokens(prefix: str, text: ColumnOrName) -> Column:
    """Return one token per distinct word, or an empty array if the text is unknown."""
    words = word_set(coalesce(known_or_null(text), lit("")))
    return transform(words, lambda word: concat(lit(f"{prefix}:"), word))
