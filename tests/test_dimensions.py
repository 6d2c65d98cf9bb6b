import random
import time

import duckdb
from pyspark.sql.functions import array

from lotledger.functions.dimensions import (
    parse_size_cm,
    metric_size,
    parse_raw_size_cm,
    extract_raw_size,
)
from lotledger.plans import record_sql
from tests import plain
from tests.support import to_multiset, evaluate_column_function

SIZES = {
    "30 x 40 cm": "30 x 40cm",
    "30x40x5cm": "30 x 40 x 5cm",
    "30.5 × 40,2 cm": "30.5 x 40.2cm",
    "12 x 16 in. (30,5 x 40 cm)": "30.5 x 40cm",
    "10 by 20 cm.": "10 x 20cm",
    "0.8 x 1 m": "0.8 x 1m",
    "Height 30 x 40 cm": "Height 30 x 40cm",
    "Sheet: 30 x 40 cm": "Sheet30 x 40cm",
    "null 30 x 40 cm": " 30 x 40cm",
    "30 x 40 cm, 50 x 60 cm": "50 x 60cm",
    "30 x 40 x 5 cm, 50 x 60 cm": "50 x 60 x 5cm",
    "30 cm x 40 cm": "40cm",
    "30 1/2 x 40 cm": "2 x 40cm",
    "1,200 x 800 mm": "1.200 x 800mm",
    "30 x 40 x cm": "30 x 40 x cm",
    "Body 5 cm": "Bod5cm",
    "高さ 30 x 40 cm": "30 x 40cm",
    **dict.fromkeys(
        ["76 X 101 cm", "30 x 40 in", "diameter 30 cm", "null", ""], "null"
    ),
    **dict.fromkeys(["30 x 40 mètres", "30 x 40 cm", "× 5 cm"], "null"),
}


def test_metric_size_examples(spark):
    assert (
        dict(zip(SIZES, evaluate_column_function(spark, metric_size, SIZES))) == SIZES
    )


def test_metric_size_matches_sql_on_random_ascii_text(spark):
    rng = random.Random(0)
    tokens = [*"xxby  ,.;(", "30", "4.5", ",5", " x ", " by "]
    tokens += ["cm", " cm", "m ", " mm", "in", "null"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 18))) for _ in range(20_000)]
    sql = f"SELECT {record_sql.metric_size('raw')} FROM unnest(?) AS texts(raw)"
    expected = [size for (size,) in duckdb.execute(sql, [texts]).fetchall()]
    assert expected.count("null") < 0.8 * len(texts)
    assert dict(
        zip(texts, evaluate_column_function(spark, metric_size, texts))
    ) == dict(zip(texts, expected))


def test_metric_size_matches_reference_regex_on_random_text(spark):
    rng = random.Random(1)
    tokens = [
        *"x×by ,.;'é秋４_\t\N{NO-BREAK SPACE}",
        "30",
        "4.5",
        " x ",
        " × ",
        "cm",
        " cm",
        "m ",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 18))) for _ in range(20_000)]
    expected = {text: plain.extract_metric_size(text) for text in texts}
    assert len(set(expected.values())) > 300
    assert (
        dict(zip(texts, evaluate_column_function(spark, metric_size, texts)))
        == expected
    )


def test_parses_long_text_quickly_without_truncation(spark):
    # Synthetic condition notes, with many letters that could start a separator.
    notes = "by descent to the buyer. relined in a box by the family " * 2000
    sizes = "; ".join(f"({number}) {number} x 40 cm" for number in range(1, 5001))
    cases = {
        notes: "null",
        f"30 x 40 cm {notes}": "30 x 40cm",
        f"Note: {notes} 30 x 40 cm": "Note30 x 40cm",
        f"{notes}\r\r(30 x 40 cm)": "30 x 40cm",
        sizes: "5000 x 40cm",
    }
    start_time = time.monotonic()
    assert evaluate_column_function(spark, metric_size, cases) == list(cases.values())
    assert time.monotonic() - start_time < 20


def test_parses_long_space_and_digit_runs_quickly_without_truncation(spark):
    spaces, digits = " " * 200_000, "1" * 200_000
    cases = {
        f"a{spaces}": "null",
        digits: "null",
        f"1{spaces}; 30 x 40 cm": "30 x 40cm",
        f"{digits}; 30 x 40 cm": "30 x 40cm",
        f"box{spaces}5 cm": "bo5cm",
        f"30{spaces}x {digits}{spaces}cm": f"30 x {digits}cm",
    }
    start_time = time.monotonic()
    assert evaluate_column_function(spark, metric_size, cases) == list(cases.values())
    assert time.monotonic() - start_time < 20


def test_converts_sizes_to_centimetres(spark):
    cases = {
        "30 x 40.5cm": [30, 40.5, None],
        "Sheet35 x 4 x 5mm": [3.5, 0.4, 0.5],
        "0.5 x 2m": [50, 200, None],
        **dict.fromkeys(
            ["40cm", "30 x 40 cm", "1234567890 x 1cm", "null", None], [None] * 3
        ),
    }
    actual = evaluate_column_function(
        spark, lambda size: array(*parse_size_cm(size)), cases
    )
    assert dict(zip(cases, actual)) == cases


def test_strict_parser_handles_inches_fractions_and_mixed_units(spark):
    cases = {
        "12 x 16 in. (30,5 x 40 cm)": [30.5, 40],
        "Sheet: 10 X 20 x 1 inches; framed": [25.4, 50.8, 2.54],
        "30 1/2 by 40 cm.": [30.5, 40],
        "1,200×800mm": [120, 80],
        "0,125 x 1 m": [12.5, 100],
        "1 m x 40 cm": [100, 40],
        "30\N{NO-BREAK SPACE}x\n40 cm, 50 x 60 cm": [30, 40],
        **dict.fromkeys(
            ["Height 30 cm", "30 x 40", "3 x 4 metres", "3 1/0 x 4 cm", "", None]
        ),
    }
    actual = evaluate_column_function(
        spark, lambda text: parse_raw_size_cm(extract_raw_size(text)), cases
    )
    assert to_multiset(zip(cases, actual)) == to_multiset(cases.items())
