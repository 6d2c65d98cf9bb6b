"""Exact k-nearest-neighbour join of queries to earlier points with 2D integer coordinates.

Regular keys have a bounded number of pairs, which are ranked directly. For hot keys, each query
first searches a multi-resolution grid index for the nearest *locations* (distinct point
coordinates), then considers only the latest points at those locations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    expr,
    greatest,
    inline,
    last,
    lit,
    rank,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from lotledger.operators.frames import prefix_columns, union_all
from lotledger.operators.skew import grid_salted_join, find_hot_keys, lookup_join
from lotledger.session import materialize

_QUERY_COLUMNS = ("day", "x", "y")
_LOCATION_COLUMNS = ("point_x", "point_y")
_GRID_CELL_COLUMNS = ("level", "cell_x", "cell_y")
# Cells are 2 ** level wide, so each grid is four times coarser than the previous one.
_LEVEL_STEP = 2


def find_nearest_prior_points(
    queries: DataFrame, points: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Join each query to up to ``k`` nearest points with equal ``keys`` and a strictly earlier ``day``.

    Both inputs must have non-negative ``x`` and ``y`` and no NULLs, and are scanned more than once.
    Points also need a ``detail`` column, and their columns are returned prefixed ``point_``.
    ``distance`` is the Manhattan distance. ``rank`` orders by distance, then by day descending,
    then by detail, x and y ascending.
    """
    points = prefix_columns(
        points.select(*keys, *_QUERY_COLUMNS, "detail"), "point_", keep=keys
    )
    hot_keys = find_hot_keys(keys, queries, points)
    if hot_keys is None:
        pairs = queries.join(points, list(keys))
    else:
        (regular_queries, hot_queries), (regular_points, hot_points) = map(
            hot_keys.split, (queries, points)
        )
        pairs = regular_queries.join(regular_points, list(keys)).unionByName(
            _find_candidates(hot_queries, hot_points, keys, k)
        )
    rank_window = Window.partitionBy(*queries.columns).orderBy(
        "distance", desc("point_day"), "point_detail", *_LOCATION_COLUMNS
    )
    return (
        pairs.filter("point_day < day")
        .withColumn("distance", _manhattan_distance())
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )


def _manhattan_distance() -> Column:
    return expr("abs(x - point_x) + abs(y - point_y)")


def _find_candidates(
    queries: DataFrame, points: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return roughly k squared candidates per query, guaranteed to include its ``k`` nearest points."""
    probes = materialize(queries.select(*keys, *_QUERY_COLUMNS).distinct())
    locations = materialize(
        points.groupBy(*keys, *_LOCATION_COLUMNS).agg(
            F.min("point_day").alias("first_day")
        )
    )
    nearest = materialize(_find_nearest_locations(probes, locations, keys, k))
    lookup_keys = [*keys, *_LOCATION_COLUMNS, "day"]
    latest = _get_latest_points(
        nearest.select(lookup_keys).distinct(), points, [*keys, *_LOCATION_COLUMNS], k
    )
    candidates = lookup_join(nearest, latest, lookup_keys, "inner").select(
        *nearest.columns, inline("latest")
    )
    return grid_salted_join(queries, materialize(candidates), [*keys, *_QUERY_COLUMNS])


def _find_nearest_locations(
    probes: DataFrame, locations: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return each probe's ``k`` nearest locations that have an earlier point, including ties.

    The finest cell containing the probe and k such locations bounds the search radius. Probes with
    no such cell fall back to the coarsest level, which keeps only the k oldest locations per key.
    """
    max_coord = locations.agg(F.max(greatest(*_LOCATION_COLUMNS))).first()[0] or 0
    # Cells at the last two levels are wider than any coordinate, so each level has one cell per key.
    levels = [*range(_LEVEL_STEP, max_coord.bit_length(), _LEVEL_STEP), 62]
    coarsest = 63
    cell_keys = [*keys, *_GRID_CELL_COLUMNS]
    row_num = row_number().over(
        Window.partitionBy(*cell_keys).orderBy("first_day", *_LOCATION_COLUMNS)
    )
    oldest = _assign_grid_cells(
        locations, [*levels, coarsest], *_LOCATION_COLUMNS
    ).withColumn("place", row_num)
    oldest = materialize(oldest.filter(col("place") <= k).drop("place"))
    full_cells = (
        oldest.groupBy(*cell_keys)
        .agg(
            collect_list(struct(*_LOCATION_COLUMNS)).alias("spots"),
            F.max("first_day").alias("full_from"),
        )
        .filter(size("spots") == k)
    )
    radius = expr(
        "array_max(transform(spots, s -> abs(x - s.point_x) + abs(y - s.point_y)))"
    )
    bound = when(col("full_from") < col("day"), struct("level", radius.alias("reach")))
    search_cells = (
        lookup_join(_assign_grid_cells(probes, levels, "x", "y"), full_cells, cell_keys)
        .groupBy(*probes.columns)
        .agg(F.min(bound).alias("bound"))
        .select(*probes.columns, "bound.*")
        .fillna({"level": coarsest, "reach": 0})
    )
    for axis in "xy":
        min_cell, max_cell = (
            expr(f"shiftright({axis} {sign} reach, level)") for sign in "-+"
        )
        search_cells = search_cells.withColumn(
            f"cell_{axis}", explode(sequence(min_cell, max_cell))
        )
    index = _assign_grid_cells(locations, levels, *_LOCATION_COLUMNS).union(
        oldest.filter(col("level") == coarsest)
    )
    distance_rank = rank().over(
        Window.partitionBy(*probes.columns).orderBy(_manhattan_distance())
    )
    return (
        grid_salted_join(materialize(search_cells), index, cell_keys)
        .filter("first_day < day")
        .filter((col("level") == coarsest) | (_manhattan_distance() <= col("reach")))
        .withColumn("place", distance_rank)
        .filter(col("place") <= k)
        .select(*probes.columns, *_LOCATION_COLUMNS)
    )


def _assign_grid_cells(
    df: DataFrame, levels: list[int], x_col: str, y_col: str
) -> DataFrame:
    """Explode each row into one row per grid level, with its cell coordinates at that level."""
    return df.withColumn("level", explode(lit(levels))).selectExpr(
        "*",
        f"shiftright({x_col}, level) AS cell_x",
        f"shiftright({y_col}, level) AS cell_y",
    )


def _get_latest_points(
    lookups: DataFrame, points: DataFrame, location_keys: list[str], k: int
) -> DataFrame:
    """For each distinct location and ``day``, return the ``latest`` k points there before that day.

    Each location has at most k points and one lookup per day, so the number of days bounds the size
    of its window partition.
    """
    row_num = row_number().over(
        Window.partitionBy(*location_keys, "point_day").orderBy("point_detail")
    )
    history_window = Window.partitionBy(*location_keys).orderBy(
        "day", desc_nulls_first("place")
    )
    point = struct("point_day", "point_detail")
    point_history = (
        points.withColumns({"place": row_num, "day": col("point_day")})
        .filter(col("place") <= k)
        .withColumn(
            "latest", collect_list(point).over(history_window.rowsBetween(1 - k, 0))
        )
    )
    cumulative_window = history_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        union_all([point_history, lookups])
        .withColumn("latest", last("latest", ignorenulls=True).over(cumulative_window))
        .filter("place IS NULL")
        .select(*location_keys, "day", "latest")
    )
