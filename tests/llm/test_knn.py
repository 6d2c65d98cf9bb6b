"""Tests that the Voronoi kNN join matches brute force and reduces replication on clustered data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from lotledger.llm import knn, knn_sql
from tests.llm.corpus import fetch_sorted_sql_rows, add_placeholder_columns

SMALL_TILES = knn.Tiling(pivots=16, queries=8, rows=100)


def vectors(spark, rows: list[tuple]):
    schema = pa.schema({"vec_id": pa.int64(), "vector": pa.list_(pa.int64())})
    return spark.createDataFrame(
        pa.table([[row[i] for row in rows] for i in (0, 1)], schema)
    )


def brute_force_knn(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    neighbors = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, v)), vec_id)
            for vec_id, v in data
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, i + 1, vec_id, -score)
            for i, (score, vec_id) in enumerate(sorted(scores)[:k])
        ]
    return sorted(neighbors)


def clustered(num_rows: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    centroids = 1000 * np.vstack([np.eye(3), -np.eye(3)])
    points = centroids[rng.integers(6, size=num_rows)] + rng.normal(
        0, 10, (num_rows, 3)
    )
    return list(enumerate(points.astype(int).tolist()))


@pytest.mark.parametrize(
    "shape", ["clustered", "ties", "uneven norms and a hot vector"]
)
def test_top_k_matches_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    points = rng.integers(-1, 2, (600, 4))
    if shape != "ties":
        points = rng.integers(-50, 50, (600, 8)) * rng.integers(0, 20, (600, 1))
        points[::3] = points[1]
    data = clustered(600) if shape == "clustered" else list(enumerate(points.tolist()))
    neighbors_df = knn.top_k(
        vectors(spark, data[::10]), vectors(spark, data), 5, tiling=SMALL_TILES
    )
    assert sorted(neighbors_df.collect()) == brute_force_knn(data[::10], data, 5)


def test_data_is_not_replicated_to_distant_groups(spark):
    df = vectors(spark, clustered(1200)).toDF("id", "vector")
    queries_df, candidates_df = knn.route_to_tiles(
        df.filter("id % 10 = 0"), df, 5, knn.Tiling(32, 10, 1000)
    )
    num_groups = queries_df.select("group").distinct().count()
    assert (
        candidates_df.select("id", "group").distinct().count() < 0.4 * 1200 * num_groups
    )


def test_top_k_handles_nulls_duplicate_ids_and_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, 1]),
        (2, []),
        (3, [0, 0]),
        (4, [2**31, 1, 5]),
        (5, [2**31 - 1]),
        (-6, [-1]),
    ]
    invalid_rows = [(1, [3, 1]), (1, [2, 9]), (7, None), (8, [1, None]), (None, [9, 9])]
    df = add_placeholder_columns(
        vectors(spark, valid_rows + invalid_rows), "id", "cell", "rank", "score"
    )
    assert sorted(knn.top_k(df, df, 9).collect()) == brute_force_knn(
        valid_rows, valid_rows, 9
    )


def test_top_k_handles_empty_input(spark):
    df = vectors(spark, [(1, [1]), (2, [2])])
    empty_df = vectors(spark, [])
    assert (
        knn.top_k(df, empty_df, 3).collect()
        == knn.top_k(empty_df, df, 3).collect()
        == []
    )


def test_quantize_maps_non_finite_components_to_null(spark):
    values = lit([0.5, -0.001, float("nan"), float("-inf")]).cast("array<float>")
    assert spark.range(1).select(knn.quantize(values)).first()[0] == [
        128,
        -1,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql(spark, sample_dir):
    expected = fetch_sorted_sql_rows(
        knn_sql.NEAREST_EMBEDDINGS_SQL, sample_dir, "embeddings"
    )
    assert sorted(knn.nearest_embeddings(spark, sample_dir).collect()) == expected != []
