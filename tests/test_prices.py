import pytest
from pyspark.sql.functions import array

from lotledger.functions import prices
from tests.support import evaluate_column_function


def dollar_range(text):
    return array(*prices.parse_usd_range(text))


CASES = {
    prices.relabel_as_usd: {
        "US$1,200 - 1,800": "US$1,200 - US$1,800",
        "1,200-1,800": "US$1,200 - US$1,800",
        "GBP 12,000": "US$12,000",
        "25000": "US$250 - US$00",
        "1,500.50": "US$1,500 - US$50",
        "1234,567": "US$123 - US$4,567",
        "Not sold": "Not sold",
        "٤٢": "٤٢",
        "null": "null",
        "": "",
    },
    prices.price_amounts: {
        "US$1,200 - 1,800": ["1200", "1800"],
        "£ 1,500.50–\n2,000": ["1500.50", "2000"],
        "25000 HKD": ["25000"],
        "9 - 1": ["9", "1"],
        "1 000": ["1000"],
        **dict.fromkeys(["1-2-3", "1,00", "1.5", "usd 5", "A$5", "5 €", "$", "", None]),
    },
    prices.price_currency: {
        "HK$5": "HKD",
        "$5 - £6": "USD",
        "5 EUR ($6)": "EUR",
        "¥5": "JPY",
        "CHF 5": "CHF",
        "5": None,
        None: None,
    },
    prices.dollar_amount: {
        "US$0": 0,
        "US$007": 7,
        "US$999,999,999,999": 999_999_999_999,
        **dict.fromkeys(
            ["US$1,000,000,000,000", "US$1000", "US$5\n", "$5", "US$1 - US$2", None]
        ),
    },
    dollar_range: {
        "US$5": [5, 5],
        "US$1,200 - US$900": [1200, 900],
        "US$1–US$2": [1, 2],
        **dict.fromkeys(
            ["US$1 – US$2", "US$1-US$2", "US$1 - US$2 - US$3", None], [None, None]
        ),
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_price_functions_return_expected_values(spark, function):
    assert (
        dict(
            zip(
                CASES[function],
                evaluate_column_function(spark, function, CASES[function]),
            )
        )
        == CASES[function]
    )


def test_long_amount_is_parsed_without_truncation(spark):
    amount = "1" + ",000" * 20_000
    assert evaluate_column_function(spark, prices.relabel_as_usd, [amount]) == [
        f"US${amount}"
    ]
    assert evaluate_column_function(spark, prices.price_amounts, [amount]) == [
        [amount.replace(",", "")]
    ]
