"""Test the price index and comparables search against handwritten cases and brute-force results."""

import random
from datetime import date

import numpy as np
import pytest

from lotledger.functions.dimensions import parse_size_mm
from lotledger.operators.nearest import find_nearest_prior_points
from lotledger.plans import market, market_sql, valuation
from tests.support import to_multiset, evaluate_column_function, frame, record, run_sql


def sale(title: str, day: str, price: int, **overrides) -> dict:
    defaults = {
        "artwork_created_date": "1931",
        "converted_dimension": "30 x 40cm",
        "medium": "Oil",
    }
    return record(
        title=title,
        sale_date=day,
        realized_price=f"US${price:,}",
        **defaults | overrides,
    )


def test_each_connected_component_of_years_has_its_own_base_year(spark):
    records = [
        *(
            sale("a", "2010-01-01", 100),
            sale("a", "2014-01-01", 400),
            sale("a", "2014-06-01", 9),
        ),
        *(sale("b", "2012-01-01", 500), sale("b", "2014-01-01", 1000)),
        *(sale("c", "2011-01-01", 100), sale("c", "2013-01-01", 100)),
        *(sale("d", "2011-01-01", 100), sale("d", "2013-01-01", 900)),
        *(sale("e", "2020-01-01", 100), sale("e", "2020-02-01", 900)),
    ]
    index_df = valuation.price_index(market.find_resales(frame(spark, records * 2)))
    assert to_multiset(index_df) == to_multiset(
        [
            *((2010, 2010, 1, 100.0), (2012, 2010, 1, 200.0), (2014, 2010, 2, 400.0)),
            *((2011, 2011, 2, 100.0), (2013, 2011, 2, 300.0)),
        ]
    )


def test_index_matches_least_squares_fit_on_individual_resales(spark, data_dir):
    index_df = valuation.repeat_sales_index(spark, data_dir)
    assert [dtype for _, dtype in index_df.dtypes] == ["int", "int", "bigint", "double"]
    rows = index_df.collect()
    resales = run_sql(market_sql.RESALES, data_dir).to_pylist()
    year_pairs = np.array(
        [(resale["previous_day"].year, resale["sale_day"].year) for resale in resales],
        int,
    )
    buy_years, sell_years = year_pairs.reshape(-1, 2).T
    years = np.array([row.sale_year for row in rows], int)
    assert sorted(years) == sorted(
        {*buy_years[buy_years != sell_years], *sell_years[buy_years != sell_years]}
    )

    design_matrix = (sell_years[:, None] == years).astype(float) - (
        buy_years[:, None] == years
    )
    assert [row.pairs for row in rows] == np.abs(design_matrix).sum(axis=0).tolist()
    design_matrix *= [row.sale_year != row.base_year for row in rows]
    log_levels, *_ = np.linalg.lstsq(
        design_matrix, np.log([resale["price_ratio"] for resale in resales])
    )
    assert [row.price_index for row in rows] == pytest.approx(
        list(100 * np.exp(log_levels))
    )


def test_parse_size_mm_rounds_half_up(spark):
    sizes = [
        "1.005 x 1m",
        "0.5005 x 1m",
        "Sheet8.45 x 1cm",
        f"0.4{'9' * 50} x 1mm",
        "8cm",
        None,
    ]
    heights = evaluate_column_function(
        spark, lambda size: parse_size_mm(size)[0], sizes
    )
    assert heights == [1005, 501, 85, 0, None, None]


def test_comparables_are_prior_priced_sales_with_same_technique(spark):
    stored = [
        sale("bigger", "2020-06-01", 900, lot="1", converted_dimension="310 x 405mm"),
        sale("older", "2019-01-01", 900, lot="2"),
        sale("cheaper", "2020-01-01", 100, lot="3"),
        *(
            sale("dearer", "2020-01-01", price, lot=None, medium="OIL, wax")
            for price in (50, 200)
        ),
        sale("same day", "2021-01-01", 100),
        sale("unpriced", "2020-06-01", 0),
        sale("a print", "2020-06-01", 100, medium="etching, oil"),
    ]
    staged = [sale("new", "2021-01-01", 0)] * 2
    comparables_df = valuation.find_comparables(
        frame(spark, staged), frame(spark, stored)
    )
    columns = [
        "comp_rank",
        "comp_lot",
        "comp_sale_day",
        "comp_price_usd",
        "distance_mm",
    ]
    assert sorted(comparables_df.select(columns).collect()) == [
        (1, "", date(2020, 1, 1), 200, 0),
        (2, "3", date(2020, 1, 1), 100, 0),
        (3, "2", date(2019, 1, 1), 900, 0),
        (4, "1", date(2020, 6, 1), 900, 15),
    ]


def test_nearest_prior_points_match_brute_force(spark, any_route):
    rng = random.Random(3)

    def make_random_row(row_id: int) -> tuple:
        spread = rng.choice([1, 4, 60, 60, 5000, 10**12])
        coordinates = (300 + rng.randrange(spread) for _ in range(2))
        return rng.choice("aaaaaab"), rng.randrange(40), *coordinates, row_id

    queries = [*map(make_random_row, range(300)), ("c", 9, 0, 0, 0), ("d", 9, 0, 0, 0)]
    points = [*map(make_random_row, range(900)), ("c", 1, 5, 5, 0)]
    expected = []
    for key, day, x, y, query_id in queries:
        prior_points = (point for point in points if point[0] == key and point[1] < day)
        ranked = sorted(
            (abs(x - p[2]) + abs(y - p[3]), -p[1], p[4]) for p in prior_points
        )
        expected += [
            (key, query_id, rank, p[2], p[0]) for rank, p in enumerate(ranked[:3], 1)
        ]

    schema = "key string, day int, x long, y long, detail int"
    nearest_df = find_nearest_prior_points(
        frame(spark, queries, schema), frame(spark, points, schema), ["key"], 3
    )
    assert to_multiset(
        nearest_df.select("key", "detail", "rank", "point_detail", "distance")
    ) == to_multiset(expected)
