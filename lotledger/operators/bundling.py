"""Pack short string columns into a single column to reduce shuffle size.

Each string in a shuffled row adds eight bytes plus padding. This overhead is larger than a lot
number or year and compresses poorly. Packing reduces it to one separator per value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    split,
    when,
)

from lotledger.operators.frames import evaluate_once

_SEPARATOR, _NULL_MARK = "\x1f", "\x1e"
_BUNDLE, _LOOSE = "bundled_texts", "loose_texts"


def pack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Pack ``text_cols`` into one delimited column. :func:`unpack_text_columns` is the exact inverse.

    Rows containing a reserved marker or invalid UTF-8 would not round-trip, so they use an array.
    """
    packed = concat_ws(
        _SEPARATOR, *(coalesce(name, lit(_NULL_MARK)) for name in text_cols)
    )
    content = concat_ws("", *text_cols)
    has_marker = content.contains(_SEPARATOR) | content.contains(_NULL_MARK)
    return (
        df.withColumn(_BUNDLE, when(~has_marker & is_valid_utf8(packed), packed))
        .withColumn(_LOOSE, when(col(_BUNDLE).isNull(), array(*text_cols)))
        .drop(*text_cols)
    )


def unpack_text_columns(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Reverse :func:`pack_text_columns`, restoring ``text_cols`` as the last columns."""

    def get_value(index: int) -> Column:
        value = col(_LOOSE)[index]
        return when(col(_BUNDLE).isNull() | (value != _NULL_MARK), value)

    split_df = evaluate_once(df, _LOOSE, coalesce(_LOOSE, split(_BUNDLE, _SEPARATOR)))
    unpacked_cols = {name: get_value(index) for index, name in enumerate(text_cols)}
    return split_df.withColumns(unpacked_cols).drop(_BUNDLE, _LOOSE)
