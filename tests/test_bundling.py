"""Test that packing and unpacking text columns is lossless."""

from itertools import product

import pytest

from lotledger.operators.bundling import pack_text_columns, unpack_text_columns
from tests.support import to_multiset, frame

# Synthetic data: missing values, the packed format's markers, and deliberately malformed UTF-8.
SAFE_VALUES = [None, b"", b"null", b" 7\n\0", "Тихий 🎨".encode()]
UNSAFE_VALUES = [b"\x1e", b"\x1f", b"a\x1fb\x1e", b"\xff", b"\xc3", b"\xa9"]


def make_string_rows(spark, values):
    rows = [(n, *texts) for n, texts in enumerate(product(values, repeat=3))]
    binary_df = frame(spark, rows, "n int, a binary, b binary, c binary")
    return rows, binary_df.selectExpr(
        "n", *(f"string({name}) AS {name}" for name in "abc")
    )


@pytest.mark.parametrize(
    "names", [["a", "b", "c"], ["b"], []], ids=["all", "one", "none"]
)
def test_pack_unpack_round_trip_preserves_bytes(spark, names):
    rows, input_df = make_string_rows(spark, SAFE_VALUES + UNSAFE_VALUES)
    unpacked_df = unpack_text_columns(
        pack_text_columns(input_df, names).repartition(3), names
    )
    assert sorted(unpacked_df.columns) == sorted(input_df.columns)
    assert to_multiset(
        unpacked_df.selectExpr("n", "binary(a)", "binary(b)", "binary(c)")
    ) == to_multiset(rows)


def test_missing_and_non_ascii_values_do_not_use_array_fallback(spark):
    _, input_df = make_string_rows(spark, SAFE_VALUES)
    assert (
        pack_text_columns(input_df, ["a", "b", "c"])
        .filter("loose_texts IS NOT NULL")
        .count()
        == 0
    )
