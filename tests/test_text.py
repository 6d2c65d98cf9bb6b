import pytest
from pyspark.sql.functions import count_distinct

from lotledger.functions import text
from tests.support import evaluate_column_function, frame

CASES = {
    text.clean_text: {
        None: "null",
        "": "null",
        "\n": "",
        " ": " ",
        "a\nb\tc\r": "ab\tc\r",
    },
    text.is_known: {None: False, "": False, "null": False, "NULL": True, " ": True},
    text.is_digits: {
        "12": True,
        "": False,
        "12\n": False,
        " 12": False,
        "٤٢": False,
        None: None,
    },
    text.lot_digits: {
        "Lot 12A-3": "123",
        "#0012": "0012",
        "A": "",
        "１２": "",
        None: "",
    },
    text.without_leading_zeros: {
        "007": "7",
        "000": "0",
        "07a": "07a",
        "0" + "9" * 40: "9" * 40,
    },
    text.whole_number: {
        "007": 7,
        "2147483647": 2**31 - 1,
        **dict.fromkeys(["2147483648", "+7", ""]),
    },
    text.word_set: {
        "Sale, sale & SPRING 2": ["2", "sale", "spring"],
        "Enchères 현대": ["enchères", "현대"],
        "été": ["e", "te"],
        "a_b": ["a", "b"],
        "***": [],
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values(spark, function):
    assert (
        dict(
            zip(
                CASES[function],
                evaluate_column_function(spark, function, CASES[function]),
            )
        )
        == CASES[function]
    )


@pytest.mark.parametrize(
    ("whole", "part", "expected"),
    [
        ("Alder & Finch, London", "finch ALDER alder", True),
        ("Alder", "Alder & Finch", False),
        ("Álder", "Alder", False),
        ("Alderman", "Alder", False),
        ("", "***", True),
        (None, "", None),
        ("Alder", None, None),
    ],
)
def test_contains_all_words(spark, whole, part, expected):
    df = frame(spark, [(whole, part)], "whole string, part string")
    assert df.select(text.contains_all_words("whole", "part")).first()[0] is expected


def test_malformed_bytes_become_replacement_characters(spark):
    raw = [b"\xff", b"a\xe2\x82", b"\xed\xa0\x80", b"\xf0\x9f\x98a", "é😀".encode()]
    decoded_df = frame(spark, [(value,) for value in raw], "raw binary").select(
        text.decode_utf8("raw")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        value.decode(errors="replace") for value in raw
    ]


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    values = [
        ("ab", "c"),
        ("a", "bc"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
    ]
    df = frame(spark, values, "one string, two string")
    assert df.select(count_distinct(text.fingerprint("one", "two"))).first()[0] == len(
        values
    )
