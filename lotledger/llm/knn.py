"""Exact top-k search by inner product, implemented as a Voronoi-partitioned kNN join.

Follows Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce", VLDB 2012.
The algorithm requires a metric, so vectors are first lifted onto a sphere with one extra
dimension, where the nearest point has the largest inner product (Bachrach et al., RecSys 2014).

1. Assign each query and data vector to the cell of its nearest pivot.
2. Use per-cell statistics to bound the distance from any query in a cell to its k-th neighbour.
3. Group neighbouring query cells, and replicate each data vector only to the groups that the
   triangle inequality cannot prune.
4. Split each group into tiles of bounded size and score them by matrix multiplication.

Pruning is effective on clustered vectors. On uniformly distributed high-dimensional vectors, the
join degrades to a block nested loop over all queries and data rows.
"""

from dataclasses import dataclass
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from lotledger.llm.batches import batch_udf
from lotledger.llm.frames import read_table, store, with_struct_fields
from lotledger.operators.skew import get_shuffle_parallelism

_CELL_TYPE = pa.struct([("cell", pa.int64()), ("distance", pa.float64())])
_SCORES_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]
)
# Well above the floating-point error of unit-sphere distances, so ties are never pruned.
_DISTANCE_TOLERANCE = 1e-5
_MIN_TILE_ROWS = 512
_SCORE_BATCH_SIZE = 2**21


@dataclass(frozen=True)
class Tiling:
    """Partitioning settings for the join. They never affect the result.

    Broadcast tables have at most ``pivots`` squared rows.
    """

    pivots: int = 1024
    queries: int = 16_384
    rows: int = 32_768


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Return each query's top ``k`` rows of ``data`` by inner product, excluding its own id.

    Ids and components are integers. The result has ``query_id``, ``rank`` (1-based), ``id_col`` and
    ``score``; ties go to the smaller id, and scores are clamped to the 64-bit range. Rows with a
    NULL id, vector or component are dropped. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the greatest vector. Other columns are ignored, and the result is empty if either
    input is empty.
    """
    tiled_queries, tiled_data = route_to_tiles(
        _select_valid_vectors(queries, id_col, vector_col),
        _select_valid_vectors(data, id_col, vector_col),
        k,
        tiling,
    )

    def search(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, data_rows, k)

    tile_keys = ["group", "block", "slice"]
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    return (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_data.groupBy(*tile_keys))
        .applyInArrow(search, "query_id long, id long, score long")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", col("id").alias(id_col), "score")
    )


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x). Non-finite components become NULL."""

    def quantize_component(x: Column) -> Column:
        return when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))

    return transform(vector, quantize_component)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches among all embeddings for every fiftieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def route_to_tiles(
    queries: DataFrame, data: DataFrame, k: int, tiling: Tiling
) -> tuple[DataFrame, DataFrame]:
    """Replicate both inputs' (id, vector) rows to each tile (group, block, slice) needing them."""
    spark = data.sparkSession
    data = store(data, "vectors")
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    row_count, width, radius = data.agg(
        F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    sphere = _Sphere(width or 0, radius or 1.0)
    pivots = _choose_pivots(
        data, row_count, sphere, min(tiling.pivots, isqrt(row_count) + 1)
    )
    data = store(_with_cells(data, sphere, pivots, False), "data-cells")
    queries = store(_with_cells(queries, sphere, pivots, True), "query-cells")

    query_counts, query_radii = _compute_cell_stats(queries, len(pivots))
    data_counts, data_radii = _compute_cell_stats(data, len(pivots))
    pivot_distances = _pairwise_distances(pivots, pivots)
    # Use k + 1 because self-matches are excluded.
    knn_bounds = _neighbour_bounds(data, pivot_distances, query_radii, k + 1)
    # For each query cell, rows closer than this to their own pivot can be pruned.
    lower_bounds = (
        pivot_distances - (query_radii + knn_bounds + _DISTANCE_TOLERANCE)[:, None]
    )

    query_routes, data_routes = [], []
    groups = _group_cells(pivot_distances, query_counts, tiling.queries)
    for group, cells in enumerate(groups):
        group_bounds = lower_bounds[cells].min(axis=0)
        data_cells = np.flatnonzero(
            (data_radii >= group_bounds) & (data_counts > 0)
        ).tolist()
        num_rows = int(data_counts[data_cells].sum())
        blocks = ceil(query_counts[cells].sum() / tiling.queries)
        target_slices = min(
            get_shuffle_parallelism(spark) // (len(groups) * blocks),
            num_rows // _MIN_TILE_ROWS,
        )
        slices = max(ceil(num_rows / tiling.rows), target_slices, 1)
        query_routes += [(cell, group, blocks, slices, 0.0) for cell in cells]
        data_routes += [
            (cell, group, blocks, slices, group_bounds[cell]) for cell in data_cells
        ]
    return _replicate_to_tiles(
        queries, query_routes, "block", "slice"
    ), _replicate_to_tiles(data, data_routes, "slice", "block")


@dataclass(frozen=True)
class _Sphere:
    """Unit-sphere transform for data vectors of up to ``width`` dimensions and norm ``radius``."""

    width: int
    radius: float

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.width).astype(float)
        norms = np.linalg.norm(points, axis=1, keepdims=True)
        if is_query:
            return np.hstack([points / np.maximum(norms, 1), np.zeros_like(norms)])
        extra_dim = np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0))
        return np.hstack([points / self.radius, extra_dim])


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        df.select(col(id_col).cast("long"), col(vector_col).cast("array<long>"))
        .toDF("id", "vector")
        .filter("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert integer lists to a matrix, zero-padding or truncating each row to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _choose_pivots(
    data: DataFrame, row_count: int, sphere: _Sphere, max_pivots: int
) -> np.ndarray:
    """Choose 1 to ``max_pivots`` distinct pivots from a sample of up to ``8 * max_pivots`` rows.

    Uses k-means++ seeding: each pivot is sampled in proportion to its squared distance from the
    previous ones, so that every cluster is covered.
    """
    id_hash = xxhash64("id")
    # Downsample first, or each of many partitions would send its own top rows to a single task.
    downsampled_df = data.filter(pmod(id_hash, row_count // (16 * max_pivots) + 1) == 0)
    sample = (
        downsampled_df.orderBy(id_hash)
        .limit(8 * max_pivots)
        .toArrow()["vector"]
        .combine_chunks()
    )
    if not len(sample):
        return np.zeros((1, sphere.width + 1))
    points = sphere.lift(sample, False)
    rng = np.random.default_rng(0)
    pivots = []
    min_sq_distances = np.full(len(points), 4.0)
    while len(pivots) < max_pivots and min_sq_distances.any():
        pivots.append(rng.choice(points, p=min_sq_distances / min_sq_distances.sum()))
        min_sq_distances = np.minimum(
            min_sq_distances, ((points - pivots[-1]) ** 2).sum(axis=1)
        )
    return np.array(pivots)


def _with_cells(
    points: DataFrame, sphere: _Sphere, pivots: np.ndarray, is_query: bool
) -> DataFrame:
    def assign_cells(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(sphere.lift(vectors, is_query), pivots)
        nearest = [distances.argmin(axis=1), distances.min(axis=1)]
        return pa.StructArray.from_arrays(nearest, type=_CELL_TYPE)

    batch_bytes = (
        8 * (sphere.width + 1) * (_SCORE_BATCH_SIZE // (len(pivots) + sphere.width))
    )
    return with_struct_fields(
        points, batch_udf(lambda: assign_cells, _CELL_TYPE, batch_bytes)("vector")
    )


def _compute_cell_stats(
    points: DataFrame, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's point count and radius (the maximum distance to its pivot)."""
    counts = np.zeros(num_cells, np.int64)
    radii = np.zeros(num_cells)
    stats_df = points.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, count, radius in stats_df.collect():
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _neighbour_bounds(
    data: DataFrame, pivot_distances: np.ndarray, query_radii: np.ndarray, k: int
) -> np.ndarray:
    """Return a per-cell upper bound on the distance from a query to its k-th nearest data row."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest = data.select("cell", "distance", rank.alias("place")).filter(
        col("place") <= k
    )
    nearest = nearest.toArrow()
    if nearest.num_rows < k:
        return np.full(len(pivot_distances), np.inf)
    cells = nearest["cell"].to_numpy()
    distances = nearest["distance"].to_numpy()
    return query_radii + [
        np.partition(row[cells] + distances, k - 1)[k - 1] for row in pivot_distances
    ]


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, target_size: int
) -> list[list[int]]:
    """Group neighbouring non-empty query cells, with about ``target_size`` queries per group."""
    groups, unassigned = [], np.flatnonzero(counts)
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(pivot_distances[unassigned[-1], unassigned], kind="stable")
        ]
        num_cells = max(
            np.searchsorted(np.cumsum(counts[unassigned]), target_size, "right"), 1
        )
        groups.append(unassigned[:num_cells].tolist())
        unassigned = unassigned[num_cells:]
    return groups


def _replicate_to_tiles(
    points: DataFrame, routes: list[tuple], hash_axis: str, explode_axis: str
) -> DataFrame:
    """Route points to their groups, hashing on one tile axis and replicating along the other."""
    col_types = {
        "cell": "long",
        "group": "int",
        "blocks": "int",
        "slices": "int",
        "least": "double",
    }
    columns = list(np.array(routes, float).reshape(-1, len(col_types)).T)
    routes_df = points.sparkSession.createDataFrame(pa.table(columns, list(col_types)))
    routes_df = routes_df.select(
        *(col(name).cast(dtype) for name, dtype in col_types.items())
    )
    return (
        points.join(broadcast(routes_df), "cell")
        .filter("distance >= least")
        .selectExpr(
            "id",
            "vector",
            "group",
            f"int(pmod(xxhash64(id), {hash_axis}s)) AS {hash_axis}",
            f"explode(sequence(0, {explode_axis}s - 1)) AS {explode_axis}",
        )
    )


def _search_tile(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    results = [_SCORES_SCHEMA.empty_table()]
    if not queries.num_rows or not data.num_rows:
        return results[0]
    data = data.sort_by("id")
    vectors = data["vector"].combine_chunks()
    data_matrix = _to_matrix(vectors, vectors.value_lengths().to_numpy().max())
    query_matrix = _to_matrix(queries["vector"].combine_chunks(), data_matrix.shape[1])
    # Doubles are fastest and are exact below 2^53. Fall back to Python integers for larger scores.
    max_norms = [
        np.linalg.norm(matrix.astype(float), axis=1).max()
        for matrix in (query_matrix, data_matrix)
    ]
    dtype = float if max_norms[0] * max_norms[1] < 2**52 else object
    query_matrix, data_matrix = query_matrix.astype(dtype), data_matrix.astype(dtype)
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    batch_size = max(_SCORE_BATCH_SIZE // len(data_matrix), 1)
    for start in range(0, len(query_matrix), batch_size):
        scores = np.clip(
            query_matrix[start : start + batch_size] @ data_matrix.T,
            -(2**63),
            2**63 - 1,
        ).astype(np.int64)
        query_idx, data_idx = np.nonzero(
            _top_k_mask(scores, min(k + 1, len(data_matrix)))
        )
        matches = pa.table(
            [
                query_ids[start + query_idx],
                data_ids[data_idx],
                scores[query_idx, data_idx],
            ],
            schema=_SCORES_SCHEMA,
        )
        results.append(
            matches.filter(query_ids[start + query_idx] != data_ids[data_idx])
        )
    return pa.concat_tables(results)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest scores per row, breaking ties by lowest column index."""
    cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > cutoff, scores == cutoff
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= remaining_slots)
